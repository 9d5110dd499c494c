WITH o AS (SELECT DISTINCT * FROM shop_orders),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_id ASC) AS rn FROM (SELECT DISTINCT * FROM order_reviews)) WHERE rn = 1),
ro AS (SELECT o.*, r.review_id, r.review_score FROM o JOIN r USING (order_id) WHERE o.order_status = 'delivered'),
f AS (SELECT order_id, customer_id, review_id, review_score,
             CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
             CAST(CAST(order_delivered_customer_date AS DATE) - order_estimated_delivery_date AS INTEGER) AS gap,
             CAST(CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE) AS INTEGER) AS dur
      FROM ro WHERE order_delivered_customer_date IS NOT NULL),
ot AS (SELECT * FROM f WHERE gap <= 0),
sp AS (SELECT DISTINCT ot.order_id, i.seller_id, ot.review_score FROM ot JOIN order_items i USING (order_id)),
g AS (SELECT seller_id, count(*) AS n, count_if(coalesce(review_score <= 2, false)) AS k FROM sp GROUP BY seller_id HAVING count(*) >= 30),
h AS (SELECT *, (20000*k + n) // (2*n) AS r FROM g),
s AS (SELECT count(*) AS cnt, sum(r) AS s1, sum(r*r) AS s2 FROM h)
SELECT seller_id, CAST(n AS BIGINT) AS total_orders, CAST(k AS BIGINT) AS negative_orders,
       CAST(CAST(r AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS negative_rate,
       CAST(CAST((2*s1 + cnt) // (2*cnt) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS avg_rate,
       CASE WHEN cnt >= 2 THEN round(sqrt(CAST(cnt*s2 - s1*s1 AS DOUBLE) / CAST(cnt*(cnt-1) AS DOUBLE)) / 100, 2) END AS stddev_rate,
       CASE WHEN cnt >= 2 AND CAST(cnt*r - s1 AS HUGEINT) > 0
                 AND CAST(cnt*r - s1 AS HUGEINT) * CAST(cnt*r - s1 AS HUGEINT) * (cnt - 1) > CAST(cnt AS HUGEINT) * (CAST(cnt AS HUGEINT)*s2 - CAST(s1 AS HUGEINT)*s1)
            THEN 'Above threshold' ELSE 'Normal' END AS status
FROM h, s ORDER BY negative_rate DESC, seller_id
