WITH o AS (SELECT DISTINCT * FROM shop_orders),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_id ASC) AS rn FROM (SELECT DISTINCT * FROM order_reviews)) WHERE rn = 1),
ro AS (SELECT o.*, r.review_id, r.review_score FROM o JOIN r USING (order_id) WHERE o.order_status = 'delivered'),
f AS (SELECT order_id, customer_id, review_id, review_score,
             CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
             CAST(CAST(order_delivered_customer_date AS DATE) - order_estimated_delivery_date AS INTEGER) AS gap,
             CAST(CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE) AS INTEGER) AS dur
      FROM ro WHERE order_delivered_customer_date IS NOT NULL),
pp AS (SELECT order_id, payment_type FROM (SELECT order_id, payment_type, row_number() OVER (PARTITION BY order_id ORDER BY payment_sequential NULLS FIRST, payment_type NULLS LAST) AS k FROM order_payments) WHERE k = 1),
pf AS (SELECT f.order_id, f.review_score, pp.payment_type, f.gap FROM f JOIN pp USING (order_id)),
t AS (SELECT * FROM pf WHERE gap <= 0),
base AS (SELECT CASE WHEN (count(*)) > 0 THEN CAST(CAST((20000*(count_if(coalesce(review_score <= 2, false))) + (count(*))) // (2*(count(*))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS b FROM t),
g AS (SELECT payment_type, count(*) AS n, count_if(coalesce(review_score <= 2, false)) AS k FROM t GROUP BY 1)
SELECT payment_type, CAST(n AS BIGINT) AS reviewed_orders, CASE WHEN (n) > 0 THEN CAST(CAST((20000*(k) + (n)) // (2*(n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS negative_rate, base.b AS baseline_rate,
       CASE WHEN CASE WHEN (n) > 0 THEN CAST(CAST((20000*(k) + (n)) // (2*(n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END > base.b * 1.5 THEN 'Above threshold' ELSE 'Normal' END AS status
FROM g, base ORDER BY negative_rate DESC, payment_type NULLS LAST
