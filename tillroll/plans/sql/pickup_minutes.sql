WITH t AS (SELECT DISTINCT order_id, order_time FROM pizza_order_lines),
m AS (
  SELECT d.runner_id, date_diff('minute', t.order_time, d.pickup_time) AS mins
  FROM t JOIN pizza_deliveries d ON t.order_id = d.order_id WHERE d.cancellation IS NULL),
a AS (SELECT runner_id, SUM(mins) AS s, COUNT(mins) AS c FROM m GROUP BY runner_id)
SELECT runner_id, CASE WHEN c > 0 THEN CAST(sign(s) * ((2 * abs(s) + c) // (2 * c)) AS DOUBLE) END AS avg_time_needed_for_pickup_min
FROM a
