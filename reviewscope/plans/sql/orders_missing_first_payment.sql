SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS orders_missing_seq_1 FROM shop_orders o
WHERE order_status = 'delivered' AND NOT EXISTS (SELECT 1 FROM order_payments p WHERE p.order_id = o.order_id AND p.payment_sequential = 1)
