WITH o AS (SELECT DISTINCT * FROM shop_orders),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_id ASC) AS rn FROM (SELECT DISTINCT * FROM order_reviews)) WHERE rn = 1),
ro AS (SELECT o.*, r.review_id, r.review_score FROM o JOIN r USING (order_id) WHERE o.order_status = 'delivered'),
b AS (SELECT CASE WHEN review_score <= 2 THEN 'negative' WHEN review_score = 3 THEN 'neutral'
                  WHEN review_score >= 4 THEN 'positive' ELSE 'unscored' END AS band FROM ro),
c AS (SELECT band, count(*) AS n FROM b GROUP BY 1)
SELECT band, CAST(n AS BIGINT) AS review_count, CASE WHEN ((SELECT sum(n) FROM c)) > 0 THEN CAST(CAST((20000*(n) + ((SELECT sum(n) FROM c))) // (2*((SELECT sum(n) FROM c))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS percentage FROM c
