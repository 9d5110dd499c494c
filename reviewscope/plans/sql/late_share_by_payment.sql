WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
pp AS (SELECT order_id, payment_type FROM (SELECT order_id, payment_type, row_number() OVER (PARTITION BY order_id ORDER BY payment_sequential NULLS FIRST, payment_type NULLS LAST) AS k FROM order_payments) WHERE k = 1),
j AS (SELECT pp.payment_type, CAST(order_delivered_customer_date AS DATE) - order_estimated_delivery_date AS gap FROM o JOIN pp USING (order_id))
SELECT payment_type, CAST(count(*) AS BIGINT) AS total_orders, CASE WHEN (count(*)) > 0 THEN CAST(CAST((20000*(count_if(gap > 0)) + (count(*))) // (2*(count(*))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS late_share
FROM j GROUP BY 1 ORDER BY late_share DESC, payment_type NULLS LAST
