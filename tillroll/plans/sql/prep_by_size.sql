WITH sz AS (SELECT order_id, order_time, COUNT(*) AS n FROM pizza_order_lines GROUP BY order_id, order_time),
m AS (
  SELECT sz.n, date_diff('second', sz.order_time, d.pickup_time) AS secs
  FROM sz JOIN pizza_deliveries d ON sz.order_id = d.order_id WHERE d.cancellation IS NULL),
a AS (SELECT n, SUM(secs) AS s, COUNT(secs) AS c FROM m GROUP BY n)
SELECT n AS number_of_pizza_per_order,
       CASE WHEN c > 0 THEN sign(s) * ((2 * abs(s) * 100 + c) // (2 * c)) / 100.0 END AS avg_time_needed_for_pickup_second
FROM a
