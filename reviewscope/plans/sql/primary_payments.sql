WITH pp AS (SELECT order_id, payment_type FROM (SELECT order_id, payment_type, row_number() OVER (PARTITION BY order_id ORDER BY payment_sequential NULLS FIRST, payment_type NULLS LAST) AS k FROM order_payments) WHERE k = 1) SELECT order_id, payment_type FROM pp
