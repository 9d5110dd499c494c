WITH f AS (WITH o AS (SELECT DISTINCT * FROM shop_orders),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_id ASC) AS rn FROM (SELECT DISTINCT * FROM order_reviews)) WHERE rn = 1),
ro AS (SELECT o.*, r.review_id, r.review_score FROM o JOIN r USING (order_id) WHERE o.order_status = 'delivered'),
f AS (SELECT order_id, customer_id, review_id, review_score,
             CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
             CAST(CAST(order_delivered_customer_date AS DATE) - order_estimated_delivery_date AS INTEGER) AS gap,
             CAST(CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE) AS INTEGER) AS dur
      FROM ro WHERE order_delivered_customer_date IS NOT NULL)
SELECT order_id, customer_id, review_id, review_score, month, gap AS expectation_gap, dur AS delivery_duration FROM f),
p AS (SELECT DISTINCT f.order_id, i.seller_id, f.review_score, f.expectation_gap FROM f JOIN order_items i USING (order_id)),
g AS (SELECT seller_id, count(*) AS n, count_if(expectation_gap > 0) AS late, count_if(coalesce(review_score <= 2, false)) AS neg,
             count_if(coalesce(review_score <= 2, false) AND expectation_gap <= 0) AS otn, count_if(expectation_gap <= 0) AS ot
      FROM p GROUP BY seller_id HAVING count(*) >= 30)
SELECT seller_id, CAST(n AS BIGINT) AS total_orders, CASE WHEN (n) > 0 THEN CAST(CAST((20000*(late) + (n)) // (2*(n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS late_share, CASE WHEN (n) > 0 THEN CAST(CAST((20000*(neg) + (n)) // (2*(n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS negative_rate,
       CASE WHEN (ot) > 0 THEN CAST(CAST((20000*(otn) + (ot)) // (2*(ot)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS on_time_negative_rate
FROM g ORDER BY late_share DESC, seller_id
