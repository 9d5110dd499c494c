SELECT * FROM (
  SELECT 'category_translation' AS table_name, 'product_category_name' AS column_name, CAST(count_if(product_category_name IS NULL) AS BIGINT) AS violations FROM category_translation
  UNION ALL SELECT 'sellers', 'seller_id', count_if(seller_id IS NULL) FROM sellers
  UNION ALL SELECT 'customers', 'customer_id', count_if(customer_id IS NULL) FROM customers
  UNION ALL SELECT 'customers', 'customer_unique_id', count_if(customer_unique_id IS NULL) FROM customers
  UNION ALL SELECT 'geolocation', 'geolocation_zip_code_prefix', count_if(geolocation_zip_code_prefix IS NULL) FROM geolocation
  UNION ALL SELECT 'geolocation', 'geolocation_lat', count_if(geolocation_lat IS NULL) FROM geolocation
  UNION ALL SELECT 'geolocation', 'geolocation_lng', count_if(geolocation_lng IS NULL) FROM geolocation
  UNION ALL SELECT 'products', 'product_id', count_if(product_id IS NULL) FROM products
  UNION ALL SELECT 'shop_orders', 'order_id', count_if(order_id IS NULL) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'customer_id', count_if(customer_id IS NULL) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'order_purchase_timestamp', count_if(order_purchase_timestamp IS NULL) FROM shop_orders
  UNION ALL SELECT 'order_items', 'order_id', count_if(order_id IS NULL) FROM order_items
  UNION ALL SELECT 'order_items', 'order_item_id', count_if(order_item_id IS NULL) FROM order_items
  UNION ALL SELECT 'order_items', 'product_id', count_if(product_id IS NULL) FROM order_items
  UNION ALL SELECT 'order_items', 'seller_id', count_if(seller_id IS NULL) FROM order_items
  UNION ALL SELECT 'order_payments', 'order_id', count_if(order_id IS NULL) FROM order_payments
  UNION ALL SELECT 'order_payments', 'payment_sequential', count_if(payment_sequential IS NULL) FROM order_payments
  UNION ALL SELECT 'order_payments', 'payment_value', count_if(payment_value IS NULL) FROM order_payments
  UNION ALL SELECT 'order_reviews', 'review_id', count_if(review_id IS NULL) FROM order_reviews
  UNION ALL SELECT 'order_reviews', 'order_id', count_if(order_id IS NULL) FROM order_reviews
  UNION ALL SELECT 'order_reviews', 'review_score', count_if(review_score IS NULL) FROM order_reviews)
