WITH o AS (SELECT DISTINCT * FROM shop_orders),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_id ASC) AS rn FROM (SELECT DISTINCT * FROM order_reviews)) WHERE rn = 1),
ro AS (SELECT o.*, r.review_id, r.review_score FROM o JOIN r USING (order_id) WHERE o.order_status = 'delivered')
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
       order_delivered_customer_date, order_estimated_delivery_date, review_id, review_score FROM ro
