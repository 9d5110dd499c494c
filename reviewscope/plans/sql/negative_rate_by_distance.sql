WITH f AS (WITH o AS (SELECT DISTINCT * FROM shop_orders),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_id ASC) AS rn FROM (SELECT DISTINCT * FROM order_reviews)) WHERE rn = 1),
ro AS (SELECT o.*, r.review_id, r.review_score FROM o JOIN r USING (order_id) WHERE o.order_status = 'delivered'),
f AS (SELECT order_id, customer_id, review_id, review_score,
             CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
             CAST(CAST(order_delivered_customer_date AS DATE) - order_estimated_delivery_date AS INTEGER) AS gap,
             CAST(CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE) AS INTEGER) AS dur
      FROM ro WHERE order_delivered_customer_date IS NOT NULL)
SELECT order_id, customer_id, review_id, review_score, month, gap AS expectation_gap, dur AS delivery_duration FROM f),
zc AS (WITH z AS (SELECT geolocation_zip_code_prefix AS zip, count(*) AS samples,
       sum(CAST(geolocation_lat * 100000000 AS HUGEINT)) AS slat, count(geolocation_lat) AS nlat,
       sum(CAST(geolocation_lng * 100000000 AS HUGEINT)) AS slng, count(geolocation_lng) AS nlng
       FROM geolocation GROUP BY 1),
zc AS (SELECT zip, samples,
       CAST(CAST(sign(slat) * ((2*abs(slat) + nlat) // (2*nlat)) AS DECIMAL(38,0)) * 0.00000001 AS DECIMAL(12,8)) AS lat,
       CAST(CAST(sign(slng) * ((2*abs(slng) + nlng) // (2*nlng)) AS DECIMAL(38,0)) * 0.00000001 AS DECIMAL(12,8)) AS lng
       FROM z)
SELECT zip AS zip_code_prefix, lat, lng, CAST(samples AS BIGINT) AS samples FROM zc),
c AS (SELECT c.customer_id, zc.lat AS c_lat, zc.lng AS c_lng FROM customers c LEFT JOIN zc ON zc.zip_code_prefix = c.customer_zip_code_prefix),
s AS (SELECT s.seller_id, zc.lat AS s_lat, zc.lng AS s_lng FROM sellers s LEFT JOIN zc ON zc.zip_code_prefix = s.seller_zip_code_prefix),
os AS (SELECT DISTINCT order_id, seller_id FROM order_items),
legs AS (SELECT f.order_id, f.review_score,
                2 * 6371.0 * asin(sqrt(least(pow(sin((radians(CAST(s_lat AS DOUBLE)) - radians(CAST(c_lat AS DOUBLE))) / 2), 2)
                  + cos(radians(CAST(c_lat AS DOUBLE))) * cos(radians(CAST(s_lat AS DOUBLE)))
                  * pow(sin((radians(CAST(s_lng AS DOUBLE)) - radians(CAST(c_lng AS DOUBLE))) / 2), 2), 1.0))) AS km
         FROM f LEFT JOIN c USING (customer_id) LEFT JOIN os USING (order_id) LEFT JOIN s USING (seller_id)),
o AS (SELECT order_id, max(km) AS km, any_value(review_score) AS review_score FROM legs GROUP BY order_id),
b AS (SELECT CASE WHEN km IS NULL THEN 4 WHEN km < 100 THEN 0 WHEN km < 500 THEN 1 WHEN km < 1000 THEN 2 ELSE 3 END AS ord, review_score FROM o)
SELECT ['0-100 km','100-500 km','500-1000 km','1000+ km','unknown'][ord+1] AS distance_bucket, CAST(count(*) AS BIGINT) AS order_count,
       CASE WHEN count(*) > 0 THEN CAST(CAST((20000*count_if(coalesce(review_score <= 2, false)) + count(*)) // (2*count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS negative_rate
FROM b GROUP BY ord ORDER BY ord
