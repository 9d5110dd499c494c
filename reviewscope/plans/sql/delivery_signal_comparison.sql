WITH g AS (WITH o AS (SELECT DISTINCT * FROM shop_orders),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_id ASC) AS rn FROM (SELECT DISTINCT * FROM order_reviews)) WHERE rn = 1),
ro AS (SELECT o.*, r.review_id, r.review_score FROM o JOIN r USING (order_id) WHERE o.order_status = 'delivered'),
f AS (SELECT order_id, customer_id, review_id, review_score,
             CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
             CAST(CAST(order_delivered_customer_date AS DATE) - order_estimated_delivery_date AS INTEGER) AS gap,
             CAST(CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE) AS INTEGER) AS dur
      FROM ro WHERE order_delivered_customer_date IS NOT NULL),
b AS (SELECT CASE WHEN gap < 0 THEN 0 WHEN gap = 0 THEN 1 WHEN gap BETWEEN 1 AND 3 THEN 2
                  WHEN gap BETWEEN 4 AND 7 THEN 3 WHEN gap BETWEEN 8 AND 14 THEN 4 ELSE 5 END AS ord, review_score FROM f)
SELECT ['Early','On time','Late 1-3 days','Late 4-7 days','Late 8-14 days','Late 15+ days'][ord+1] AS expectation_bucket,
       CAST(count(*) AS BIGINT) AS order_count, CASE WHEN (count(*)) > 0 THEN CAST(CAST((20000*(count_if(coalesce(review_score <= 2, false))) + (count(*))) // (2*(count(*))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS negative_rate
FROM b GROUP BY ord ORDER BY ord),
d AS (WITH o AS (SELECT DISTINCT * FROM shop_orders),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_id ASC) AS rn FROM (SELECT DISTINCT * FROM order_reviews)) WHERE rn = 1),
ro AS (SELECT o.*, r.review_id, r.review_score FROM o JOIN r USING (order_id) WHERE o.order_status = 'delivered'),
f AS (SELECT order_id, customer_id, review_id, review_score,
             CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
             CAST(CAST(order_delivered_customer_date AS DATE) - order_estimated_delivery_date AS INTEGER) AS gap,
             CAST(CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE) AS INTEGER) AS dur
      FROM ro WHERE order_delivered_customer_date IS NOT NULL),
b AS (SELECT CASE WHEN dur <= 7 THEN 0 WHEN dur BETWEEN 8 AND 14 THEN 1 WHEN dur BETWEEN 15 AND 21 THEN 2
                  WHEN dur BETWEEN 22 AND 30 THEN 3 ELSE 4 END AS ord, review_score FROM f)
SELECT ['0-7 days','8-14 days','15-21 days','22-30 days','30+ days'][ord+1] AS duration_bucket,
       CAST(count(*) AS BIGINT) AS order_count, CASE WHEN (count(*)) > 0 THEN CAST(CAST((20000*(count_if(coalesce(review_score <= 2, false))) + (count(*))) // (2*(count(*))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS negative_rate
FROM b GROUP BY ord ORDER BY ord),
r AS (SELECT 'expectation_gap' AS signal, negative_rate FROM g UNION ALL SELECT 'delivery_duration', negative_rate FROM d),
s AS (SELECT signal, min(negative_rate) AS min_rate, max(negative_rate) AS max_rate FROM r GROUP BY signal),
t AS (SELECT *, CAST(max_rate - min_rate AS DECIMAL(5,2)) AS swing_pp FROM s)
SELECT signal, min_rate, max_rate, swing_pp,
       CASE WHEN min_rate <> 0 THEN CAST(CAST((2*CAST(max_rate*100 AS BIGINT)*100 + CAST(min_rate*100 AS BIGINT)) // (2*CAST(min_rate*100 AS BIGINT)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS multiplier,
       swing_pp = (SELECT max(swing_pp) FROM t) AND (SELECT count(*) FROM t WHERE swing_pp = (SELECT max(swing_pp) FROM t)) = 1 AS is_stronger
FROM t ORDER BY signal
