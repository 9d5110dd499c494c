WITH o AS (SELECT DISTINCT * FROM shop_orders),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_id ASC) AS rn FROM (SELECT DISTINCT * FROM order_reviews)) WHERE rn = 1),
ro AS (SELECT o.*, r.review_id, r.review_score FROM o JOIN r USING (order_id) WHERE o.order_status = 'delivered'),
f AS (SELECT order_id, customer_id, review_id, review_score,
             CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
             CAST(CAST(order_delivered_customer_date AS DATE) - order_estimated_delivery_date AS INTEGER) AS gap,
             CAST(CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE) AS INTEGER) AS dur
      FROM ro WHERE order_delivered_customer_date IS NOT NULL),
c AS (SELECT CASE WHEN gap < 0 THEN 'early' WHEN gap = 0 THEN 'on_time' WHEN gap > 0 THEN 'late' ELSE 'unknown' END AS timing,
             count(*) AS n, count_if(coalesce(review_score <= 2, false)) AS k FROM f GROUP BY 1)
SELECT timing, CAST(n AS BIGINT) AS orders, CAST(k AS BIGINT) AS negative_orders,
       CASE WHEN ((SELECT sum(n) FROM c)) > 0 THEN CAST(CAST((20000*(n) + ((SELECT sum(n) FROM c))) // (2*((SELECT sum(n) FROM c))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS order_share, CASE WHEN ((SELECT sum(k) FROM c)) > 0 THEN CAST(CAST((20000*(k) + ((SELECT sum(k) FROM c))) // (2*((SELECT sum(k) FROM c))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS negative_share FROM c
