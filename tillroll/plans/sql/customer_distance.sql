WITH o AS (SELECT DISTINCT order_id, customer_id FROM pizza_order_lines),
a AS (
  SELECT o.customer_id, SUM(CAST(d.distance * 10 AS BIGINT)) AS s, COUNT(d.distance) AS c
  FROM o JOIN pizza_deliveries d ON o.order_id = d.order_id WHERE d.cancellation IS NULL
  GROUP BY o.customer_id)
SELECT customer_id, CASE WHEN c > 0 THEN sign(s) * ((2 * abs(s) * 10 + c) // (2 * c)) / 100.0 END AS avg_distance_per_customer
FROM a
