WITH o AS (
  SELECT d.runner_id, CAST(pickup_time AS DATE) AS day, date_diff('minute', l.t, d.pickup_time) + duration AS m
  FROM pizza_deliveries d JOIN (SELECT order_id, min(order_time) AS t FROM pizza_order_lines GROUP BY 1) l ON l.order_id = d.order_id
  WHERE cancellation IS NULL AND pickup_time IS NOT NULL AND duration IS NOT NULL)
SELECT runner_id, day, count(*) AS orders, count(*) FILTER (m > 45) AS breaches, max(m) AS worst_minutes FROM o GROUP BY 1, 2
