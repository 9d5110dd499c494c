WITH o AS (SELECT DISTINCT * FROM shop_orders),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_id ASC) AS rn FROM (SELECT DISTINCT * FROM order_reviews)) WHERE rn = 1),
ro AS (SELECT o.*, r.review_id, r.review_score FROM o JOIN r USING (order_id) WHERE o.order_status = 'delivered'),
f AS (SELECT order_id, customer_id, review_id, review_score,
             CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
             CAST(CAST(order_delivered_customer_date AS DATE) - order_estimated_delivery_date AS INTEGER) AS gap,
             CAST(CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE) AS INTEGER) AS dur
      FROM ro WHERE order_delivered_customer_date IS NOT NULL)
SELECT order_id, customer_id, review_id, review_score, month, gap AS expectation_gap, dur AS delivery_duration FROM f
