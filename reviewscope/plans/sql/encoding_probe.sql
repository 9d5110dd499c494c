SELECT review_comment_message FROM order_reviews WHERE contains(review_comment_message, 'ã')
ORDER BY review_comment_message LIMIT 3
