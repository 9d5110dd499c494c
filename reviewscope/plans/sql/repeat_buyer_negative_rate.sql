WITH ro AS (WITH o AS (SELECT DISTINCT * FROM shop_orders),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_id ASC) AS rn FROM (SELECT DISTINCT * FROM order_reviews)) WHERE rn = 1),
ro AS (SELECT o.*, r.review_id, r.review_score FROM o JOIN r USING (order_id) WHERE o.order_status = 'delivered')
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
       order_delivered_customer_date, order_estimated_delivery_date, review_id, review_score FROM ro),
pe AS (SELECT ro.order_id, c.customer_unique_id, ro.order_purchase_timestamp, ro.review_score
       FROM ro JOIN customers c USING (customer_id)),
k AS (SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS k FROM pe),
pp AS (SELECT customer_unique_id, count(*) AS n, bool_or(k = 1 AND coalesce(review_score <= 2, false)) AS first_negative, bool_or(k = 2 AND coalesce(review_score <= 2, false)) AS second_negative
       FROM k WHERE k <= 2 GROUP BY customer_unique_id HAVING count(*) = 2),
g AS (SELECT first_negative, count(*) AS persons, count_if(second_negative) AS sn FROM pp GROUP BY first_negative)
SELECT first_negative AS first_order_negative, CAST(persons AS BIGINT) AS persons, CAST(sn AS BIGINT) AS second_negative_orders,
       CASE WHEN (persons) > 0 THEN CAST(CAST((20000*(sn) + (persons)) // (2*(persons)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS second_negative_rate
FROM g ORDER BY first_order_negative
