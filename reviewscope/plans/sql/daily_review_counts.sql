SELECT CAST(review_answer_timestamp AS DATE) AS day, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count_if(coalesce(review_score <= 2, false)) AS BIGINT) AS negative_reviews
FROM (SELECT DISTINCT * FROM order_reviews) WHERE review_answer_timestamp IS NOT NULL
GROUP BY 1 ORDER BY 1
