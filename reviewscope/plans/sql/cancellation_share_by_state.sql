WITH o AS (SELECT DISTINCT * FROM shop_orders),
j AS (SELECT c.customer_state, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, o.order_status
      FROM o JOIN customers c USING (customer_id)),
g AS (SELECT customer_state, month, count(*) AS n, count_if(order_status IN ('canceled', 'unavailable')) AS k FROM j GROUP BY 1, 2)
SELECT customer_state, month, CAST(n AS BIGINT) AS orders, CAST(k AS BIGINT) AS canceled_orders,
       CASE WHEN n > 0 THEN CAST(CAST((20000*k + n) // (2*n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS cancel_share
FROM g ORDER BY customer_state NULLS LAST, month
