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
f AS (WITH o AS (SELECT DISTINCT * FROM shop_orders),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_id ASC) AS rn FROM (SELECT DISTINCT * FROM order_reviews)) WHERE rn = 1),
ro AS (SELECT o.*, r.review_id, r.review_score FROM o JOIN r USING (order_id) WHERE o.order_status = 'delivered'),
f AS (SELECT order_id, customer_id, review_id, review_score,
             CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
             CAST(CAST(order_delivered_customer_date AS DATE) - order_estimated_delivery_date AS INTEGER) AS gap,
             CAST(CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE) AS INTEGER) AS dur
      FROM ro WHERE order_delivered_customer_date IS NOT NULL)
SELECT order_id, customer_id, review_id, review_score, month, gap AS expectation_gap, dur AS delivery_duration FROM f),
so AS (WITH o AS (SELECT DISTINCT * FROM shop_orders),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_id ASC) AS rn FROM (SELECT DISTINCT * FROM order_reviews)) WHERE rn = 1),
ro AS (SELECT o.*, r.review_id, r.review_score FROM o JOIN r USING (order_id) WHERE o.order_status = 'delivered'),
f AS (SELECT order_id, customer_id, review_id, review_score,
             CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
             CAST(CAST(order_delivered_customer_date AS DATE) - order_estimated_delivery_date AS INTEGER) AS gap,
             CAST(CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE) AS INTEGER) AS dur
      FROM ro WHERE order_delivered_customer_date IS NOT NULL),
ot AS (SELECT * FROM f WHERE gap <= 0),
j AS (SELECT c.customer_state, ot.review_score FROM ot JOIN customers c USING (customer_id)),
base AS (SELECT CASE WHEN (count(*)) > 0 THEN CAST(CAST((20000*(count_if(coalesce(review_score <= 2, false))) + (count(*))) // (2*(count(*))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS b FROM j),
g AS (SELECT customer_state, count(*) AS n, count_if(coalesce(review_score <= 2, false)) AS k FROM j GROUP BY customer_state HAVING count(*) >= 10)
SELECT customer_state, CAST(n AS BIGINT) AS total_orders, CAST(k AS BIGINT) AS negative_orders, CASE WHEN (n) > 0 THEN CAST(CAST((20000*(k) + (n)) // (2*(n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS negative_rate,
       base.b AS on_time_baseline_rate,
       CASE WHEN CASE WHEN (n) > 0 THEN CAST(CAST((20000*(k) + (n)) // (2*(n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END > base.b * 1.5 THEN 'Above threshold' ELSE 'Normal' END AS status
FROM g, base ORDER BY negative_rate DESC, customer_state NULLS LAST),
se AS (WITH o AS (SELECT DISTINCT * FROM shop_orders),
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
FROM h, s ORDER BY negative_rate DESC, seller_id),
co AS (WITH o AS (SELECT DISTINCT * FROM shop_orders),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_id ASC) AS rn FROM (SELECT DISTINCT * FROM order_reviews)) WHERE rn = 1),
ro AS (SELECT o.*, r.review_id, r.review_score FROM o JOIN r USING (order_id) WHERE o.order_status = 'delivered'),
f AS (SELECT order_id, customer_id, review_id, review_score,
             CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
             CAST(CAST(order_delivered_customer_date AS DATE) - order_estimated_delivery_date AS INTEGER) AS gap,
             CAST(CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE) AS INTEGER) AS dur
      FROM ro WHERE order_delivered_customer_date IS NOT NULL),
ot AS (SELECT * FROM f WHERE gap <= 0),
cp AS (SELECT DISTINCT ot.order_id, coalesce(t.product_category_name_english, p.product_category_name, 'uncategorized') AS category, ot.review_score
       FROM ot JOIN order_items i USING (order_id) JOIN products p USING (product_id)
       LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name),
base AS (SELECT CASE WHEN (count(*)) > 0 THEN CAST(CAST((20000*(count_if(coalesce(review_score <= 2, false))) + (count(*))) // (2*(count(*))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS b FROM (SELECT DISTINCT order_id, review_score FROM cp)),
g AS (SELECT category, count(*) AS n, count_if(coalesce(review_score <= 2, false)) AS k FROM cp GROUP BY category HAVING count(*) >= 30)
SELECT category, CAST(n AS BIGINT) AS total_orders, CAST(k AS BIGINT) AS negative_orders, CASE WHEN (n) > 0 THEN CAST(CAST((20000*(k) + (n)) // (2*(n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS negative_rate,
       base.b AS baseline_rate,
       CASE WHEN CASE WHEN (n) > 0 THEN CAST(CAST((20000*(k) + (n)) // (2*(n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END > base.b * 1.5 THEN 'Above threshold' ELSE 'Normal' END AS status
FROM g, base ORDER BY negative_rate DESC, category),
po AS (WITH o AS (SELECT DISTINCT * FROM shop_orders),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_id ASC) AS rn FROM (SELECT DISTINCT * FROM order_reviews)) WHERE rn = 1),
ro AS (SELECT o.*, r.review_id, r.review_score FROM o JOIN r USING (order_id) WHERE o.order_status = 'delivered'),
f AS (SELECT order_id, customer_id, review_id, review_score,
             CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
             CAST(CAST(order_delivered_customer_date AS DATE) - order_estimated_delivery_date AS INTEGER) AS gap,
             CAST(CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE) AS INTEGER) AS dur
      FROM ro WHERE order_delivered_customer_date IS NOT NULL),
pp AS (SELECT order_id, payment_type FROM (SELECT order_id, payment_type, row_number() OVER (PARTITION BY order_id ORDER BY payment_sequential NULLS FIRST, payment_type NULLS LAST) AS k FROM order_payments) WHERE k = 1),
pf AS (SELECT f.order_id, f.review_score, pp.payment_type, f.gap FROM f JOIN pp USING (order_id)),
t AS (SELECT * FROM pf WHERE gap <= 0),
base AS (SELECT CASE WHEN (count(*)) > 0 THEN CAST(CAST((20000*(count_if(coalesce(review_score <= 2, false))) + (count(*))) // (2*(count(*))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS b FROM t),
g AS (SELECT payment_type, count(*) AS n, count_if(coalesce(review_score <= 2, false)) AS k FROM t GROUP BY 1)
SELECT payment_type, CAST(n AS BIGINT) AS reviewed_orders, CASE WHEN (n) > 0 THEN CAST(CAST((20000*(k) + (n)) // (2*(n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS negative_rate, base.b AS baseline_rate,
       CASE WHEN CASE WHEN (n) > 0 THEN CAST(CAST((20000*(k) + (n)) // (2*(n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END > base.b * 1.5 THEN 'Above threshold' ELSE 'Normal' END AS status
FROM g, base ORDER BY negative_rate DESC, payment_type NULLS LAST),
u AS (
  SELECT 'delivery_delay' AS factor, (SELECT max(negative_rate) FROM g WHERE expectation_bucket LIKE 'Late%') AS peak_rate,
         (SELECT count(*) FROM f WHERE expectation_gap > 0) AS affected_orders
  UNION ALL SELECT 'state', max(negative_rate) FILTER (WHERE status = 'Above threshold'), coalesce(sum(total_orders) FILTER (WHERE status = 'Above threshold'), 0) FROM so
  UNION ALL SELECT 'seller', max(negative_rate) FILTER (WHERE status = 'Above threshold'), coalesce(sum(total_orders) FILTER (WHERE status = 'Above threshold'), 0) FROM se
  UNION ALL SELECT 'category', max(negative_rate) FILTER (WHERE status = 'Above threshold'), coalesce(sum(total_orders) FILTER (WHERE status = 'Above threshold'), 0) FROM co
  UNION ALL SELECT 'payment_type', max(negative_rate) FILTER (WHERE status = 'Above threshold'), coalesce(sum(reviewed_orders) FILTER (WHERE status = 'Above threshold'), 0) FROM po)
SELECT factor, peak_rate, CAST(affected_orders AS BIGINT) AS affected_orders,
       CAST(row_number() OVER (ORDER BY affected_orders > 0 DESC, peak_rate DESC NULLS LAST, affected_orders DESC, factor) AS INTEGER) AS priority
FROM u ORDER BY priority
