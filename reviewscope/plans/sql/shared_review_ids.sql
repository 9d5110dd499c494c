SELECT review_id, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count FROM order_reviews
GROUP BY review_id HAVING count(DISTINCT order_id) >= 2
