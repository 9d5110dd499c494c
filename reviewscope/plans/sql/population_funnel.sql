WITH o AS (SELECT DISTINCT * FROM shop_orders),
rv AS (SELECT DISTINCT order_id FROM order_reviews),
py AS (SELECT DISTINCT order_id FROM order_payments),
x AS (SELECT o.order_id, o.order_status = 'delivered' AS d, rv.order_id IS NOT NULL AS rvw, py.order_id IS NOT NULL AS paid,
             o.order_delivered_customer_date IS NOT NULL AS dated,
             CAST(o.order_delivered_customer_date AS DATE) - o.order_estimated_delivery_date AS gap
      FROM o LEFT JOIN rv USING (order_id) LEFT JOIN py USING (order_id))
SELECT stage, CAST(orders AS BIGINT) AS orders FROM (
  SELECT 'all_orders' AS stage, count(*) AS orders FROM x UNION ALL
  SELECT 'delivered', count_if(d) FROM x UNION ALL
  SELECT 'reviewed', count_if(d AND rvw) FROM x UNION ALL
  SELECT 'dated', count_if(d AND rvw AND dated) FROM x UNION ALL
  SELECT 'on_time', count_if(d AND rvw AND dated AND gap <= 0) FROM x UNION ALL
  SELECT 'reviewed_paid', count_if(d AND rvw AND dated AND paid) FROM x UNION ALL
  SELECT 'delivered_dated_paid', count_if(d AND dated AND paid) FROM x)
