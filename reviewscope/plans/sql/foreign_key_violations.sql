SELECT table_name, column_name, value, CAST(row_count AS BIGINT) AS row_count FROM (
  SELECT 'products' AS table_name, 'product_category_name' AS column_name, product_category_name AS value, count(*) AS row_count FROM products WHERE product_category_name IS NOT NULL AND product_category_name NOT IN (SELECT product_category_name FROM category_translation WHERE product_category_name IS NOT NULL) GROUP BY 3
  UNION ALL SELECT 'shop_orders', 'customer_id', customer_id, count(*) FROM shop_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) GROUP BY 3
  UNION ALL SELECT 'order_items', 'order_id', order_id, count(*) FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) GROUP BY 3
  UNION ALL SELECT 'order_items', 'product_id', product_id, count(*) FROM order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY 3
  UNION ALL SELECT 'order_items', 'seller_id', seller_id, count(*) FROM order_items WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL) GROUP BY 3
  UNION ALL SELECT 'order_payments', 'order_id', order_id, count(*) FROM order_payments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) GROUP BY 3
  UNION ALL SELECT 'order_reviews', 'order_id', order_id, count(*) FROM order_reviews WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) GROUP BY 3)
