WITH o AS (SELECT DISTINCT * FROM shop_orders),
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
sp AS (SELECT DISTINCT ot.order_id, i.seller_id, ot.review_score FROM ot JOIN order_items i USING (order_id)),
g AS (SELECT seller_id, (20000*count_if(coalesce(review_score <= 2, false)) + count(*)) // (2*count(*)) AS r FROM sp GROUP BY seller_id HAVING count(*) >= 30)
SELECT 'order_pooled' AS method, CASE WHEN (count(*)) > 0 THEN CAST(CAST((20000*(count_if(coalesce(review_score <= 2, false))) + (count(*))) // (2*(count(*))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS rate FROM ot
UNION ALL SELECT 'order_category_pooled', CASE WHEN (count(*)) > 0 THEN CAST(CAST((20000*(count_if(coalesce(review_score <= 2, false))) + (count(*))) // (2*(count(*))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END FROM cp
UNION ALL SELECT 'seller_unweighted_mean', CASE WHEN count(*) > 0 THEN CAST(CAST((2*sum(r) + count(*)) // (2*count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END FROM g
