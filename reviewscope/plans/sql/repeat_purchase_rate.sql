WITH p AS (SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n
           FROM shop_orders o JOIN customers c USING (customer_id) WHERE o.order_status = 'delivered' GROUP BY 1)
SELECT CASE WHEN (count(*)) > 0 THEN CAST(CAST((20000*(count_if(n >= 2)) + (count(*))) // (2*(count(*))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS repeat_purchase_rate FROM p
