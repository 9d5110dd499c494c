SELECT table_name, key_value, CAST(row_count AS BIGINT) AS row_count FROM (
  SELECT 'category_translation' AS table_name, coalesce(product_category_name, '') AS key_value, count(*) AS row_count FROM category_translation GROUP BY product_category_name HAVING count(*) > 1
  UNION ALL SELECT 'sellers', coalesce(seller_id, ''), count(*) FROM sellers GROUP BY seller_id HAVING count(*) > 1
  UNION ALL SELECT 'customers', coalesce(customer_id, ''), count(*) FROM customers GROUP BY customer_id HAVING count(*) > 1
  UNION ALL SELECT 'products', coalesce(product_id, ''), count(*) FROM products GROUP BY product_id HAVING count(*) > 1
  UNION ALL SELECT 'shop_orders', coalesce(order_id, ''), count(*) FROM shop_orders GROUP BY order_id HAVING count(*) > 1
  UNION ALL SELECT 'order_items', coalesce(order_id, '') || '|' || coalesce(CAST(order_item_id AS VARCHAR), ''), count(*) FROM order_items GROUP BY order_id, order_item_id HAVING count(*) > 1
  UNION ALL SELECT 'order_payments', coalesce(order_id, '') || '|' || coalesce(CAST(payment_sequential AS VARCHAR), ''), count(*) FROM order_payments GROUP BY order_id, payment_sequential HAVING count(*) > 1
  UNION ALL SELECT 'order_reviews', coalesce(review_id, '') || '|' || coalesce(order_id, ''), count(*) FROM order_reviews GROUP BY review_id, order_id HAVING count(*) > 1)
