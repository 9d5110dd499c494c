WITH sp AS (WITH o AS (SELECT DISTINCT * FROM shop_orders),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_id ASC) AS rn FROM (SELECT DISTINCT * FROM order_reviews)) WHERE rn = 1),
ro AS (SELECT o.*, r.review_id, r.review_score FROM o JOIN r USING (order_id) WHERE o.order_status = 'delivered'),
f AS (SELECT order_id, customer_id, review_id, review_score,
             CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
             CAST(CAST(order_delivered_customer_date AS DATE) - order_estimated_delivery_date AS INTEGER) AS gap,
             CAST(CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE) AS INTEGER) AS dur
      FROM ro WHERE order_delivered_customer_date IS NOT NULL),
ot AS (SELECT * FROM f WHERE gap <= 0),
sp AS (SELECT DISTINCT ot.order_id, i.seller_id, ot.review_score FROM ot JOIN order_items i USING (order_id)) SELECT order_id, seller_id, review_score FROM sp),
cp AS (WITH o AS (SELECT DISTINCT * FROM shop_orders),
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
       LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name) SELECT order_id, category, review_score FROM cp),
cut AS (SELECT * FROM (VALUES (10), (30)) v(min_orders)),
sg AS (SELECT seller_id, count(*) AS n, (20000*count_if(coalesce(review_score <= 2, false)) + count(*)) // (2*count(*)) AS r FROM sp GROUP BY seller_id),
sk AS (SELECT cut.min_orders, sg.* FROM cut JOIN sg ON sg.n >= cut.min_orders),
ss AS (SELECT min_orders, count(*) AS cnt, sum(r) AS s1, sum(r*r) AS s2 FROM sk GROUP BY min_orders),
sf AS (SELECT sk.min_orders, count(*) AS evaluated,
              count_if(ss.cnt >= 2 AND CAST(ss.cnt*sk.r - ss.s1 AS HUGEINT) > 0 AND
                       CAST(ss.cnt*sk.r - ss.s1 AS HUGEINT) * CAST(ss.cnt*sk.r - ss.s1 AS HUGEINT) * (ss.cnt - 1)
                       > CAST(ss.cnt AS HUGEINT) * (CAST(ss.cnt AS HUGEINT)*ss.s2 - CAST(ss.s1 AS HUGEINT)*ss.s1)) AS flagged
       FROM sk JOIN ss USING (min_orders) GROUP BY sk.min_orders),
cb AS (SELECT (20000*count_if(coalesce(review_score <= 2, false)) + count(*)) // (2*count(*)) AS b FROM (SELECT DISTINCT order_id, review_score FROM cp)),
cg AS (SELECT category, count(*) AS n, (20000*count_if(coalesce(review_score <= 2, false)) + count(*)) // (2*count(*)) AS r FROM cp GROUP BY category),
cf AS (SELECT cut.min_orders, count(cg.category) AS evaluated, count_if(cg.r * 10 > cb.b * 15) AS flagged
       FROM cut LEFT JOIN cg ON cg.n >= cut.min_orders CROSS JOIN cb GROUP BY cut.min_orders)
SELECT 'seller' AS factor, CAST(cut.min_orders AS INTEGER) AS min_orders, CAST(coalesce(sf.evaluated, 0) AS BIGINT) AS evaluated, CAST(coalesce(sf.flagged, 0) AS BIGINT) AS flagged
FROM cut LEFT JOIN sf USING (min_orders)
UNION ALL
SELECT 'category', CAST(min_orders AS INTEGER), CAST(evaluated AS BIGINT), CAST(flagged AS BIGINT) FROM cf
