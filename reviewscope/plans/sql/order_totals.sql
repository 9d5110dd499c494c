SELECT order_id, CAST(count(*) AS BIGINT) AS item_count, CAST(sum(price) AS DECIMAL(17,2)) AS price_total,
       CAST(sum(freight_value) AS DECIMAL(16,2)) AS freight_total
FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id
