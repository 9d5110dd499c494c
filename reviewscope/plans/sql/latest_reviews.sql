WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_id ASC) AS rn FROM (SELECT DISTINCT * FROM order_reviews)) WHERE rn = 1)
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date,
       review_answer_timestamp, CAST(rn AS INTEGER) AS rn FROM r
