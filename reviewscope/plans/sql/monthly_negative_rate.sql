WITH o AS (SELECT DISTINCT * FROM shop_orders),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_id ASC) AS rn FROM (SELECT DISTINCT * FROM order_reviews)) WHERE rn = 1),
ro AS (SELECT o.*, r.review_id, r.review_score FROM o JOIN r USING (order_id) WHERE o.order_status = 'delivered'),
cal AS (SELECT CAST(m AS DATE) AS month FROM (SELECT unnest(generate_series(date_trunc('month', min(order_purchase_timestamp)), date_trunc('month', max(order_purchase_timestamp)), INTERVAL 1 MONTH)) AS m FROM shop_orders)),
c AS (SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, count(*) AS n, count_if(coalesce(review_score <= 2, false)) AS k FROM ro GROUP BY 1)
SELECT cal.month, CAST(coalesce(n, 0) AS BIGINT) AS reviewed_orders, CAST(coalesce(k, 0) AS BIGINT) AS negative_orders,
       coalesce(CASE WHEN (n) > 0 THEN CAST(CAST((20000*(k) + (n)) // (2*(n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END, CAST(0 AS DECIMAL(5,2))) AS negative_rate
FROM cal LEFT JOIN c USING (month) ORDER BY month
