WITH f AS (WITH o AS (SELECT DISTINCT * FROM shop_orders),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_id ASC) AS rn FROM (SELECT DISTINCT * FROM order_reviews)) WHERE rn = 1),
ro AS (SELECT o.*, r.review_id, r.review_score FROM o JOIN r USING (order_id) WHERE o.order_status = 'delivered')
SELECT order_id, customer_id, review_score,
       CAST(CAST(order_delivered_customer_date AS DATE) - order_estimated_delivery_date AS INTEGER) AS expectation_gap
FROM ro WHERE order_delivered_customer_date IS NOT NULL),
p AS (SELECT DISTINCT f.order_id, s.seller_state, c.customer_state, f.review_score, f.expectation_gap
      FROM f JOIN customers c USING (customer_id) JOIN order_items i USING (order_id) JOIN sellers s USING (seller_id)),
g AS (SELECT seller_state, customer_state, count(*) AS n, count_if(expectation_gap > 0) AS late,
             count_if(coalesce(review_score <= 2, false)) AS neg
      FROM p GROUP BY seller_state, customer_state HAVING count(*) >= 30)
SELECT seller_state, customer_state, CAST(n AS BIGINT) AS total_orders,
       CASE WHEN (n) > 0 THEN CAST(CAST((20000*(late) + (n)) // (2*(n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS late_share,
       CASE WHEN (n) > 0 THEN CAST(CAST((20000*(neg) + (n)) // (2*(n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS negative_rate
FROM g ORDER BY late_share DESC, seller_state NULLS LAST, customer_state NULLS LAST
