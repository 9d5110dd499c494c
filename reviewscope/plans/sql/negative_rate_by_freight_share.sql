WITH f AS (WITH o AS (SELECT DISTINCT * FROM shop_orders),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_id ASC) AS rn FROM (SELECT DISTINCT * FROM order_reviews)) WHERE rn = 1),
ro AS (SELECT o.*, r.review_id, r.review_score FROM o JOIN r USING (order_id) WHERE o.order_status = 'delivered'),
f AS (SELECT order_id, customer_id, review_id, review_score,
             CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
             CAST(CAST(order_delivered_customer_date AS DATE) - order_estimated_delivery_date AS INTEGER) AS gap,
             CAST(CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE) AS INTEGER) AS dur
      FROM ro WHERE order_delivered_customer_date IS NOT NULL)
SELECT order_id, customer_id, review_id, review_score, month, gap AS expectation_gap, dur AS delivery_duration FROM f),
t AS (SELECT order_id, sum(price) AS price_total, sum(freight_value) AS freight_total FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
o AS (SELECT f.order_id, f.review_score, t.price_total + t.freight_total AS v, t.freight_total AS fr FROM f LEFT JOIN t USING (order_id)),
b AS (SELECT CASE WHEN v IS NULL OR v <= 0 THEN 4 WHEN fr * 10 < v THEN 0 WHEN fr * 10 < v * 2 THEN 1
                  WHEN fr * 10 < v * 3 THEN 2 ELSE 3 END AS ord, review_score FROM o)
SELECT ['under 10%','10-20%','20-30%','30% and over','unknown'][ord+1] AS freight_band, CAST(count(*) AS BIGINT) AS order_count,
       CASE WHEN count(*) > 0 THEN CAST(CAST((20000*count_if(coalesce(review_score <= 2, false)) + count(*)) // (2*count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS negative_rate
FROM b GROUP BY ord ORDER BY ord
