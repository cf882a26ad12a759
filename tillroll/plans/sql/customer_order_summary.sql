WITH per_order AS (
  SELECT customer_id, order_id, COUNT(*) AS lines, MIN(order_time) AS first_t, MAX(order_time) AS last_t
  FROM pizza_order_lines GROUP BY customer_id, order_id),
j AS (
  SELECT p.*, d.order_id AS d_order, d.cancellation, d.distance
  FROM per_order p LEFT JOIN pizza_deliveries d ON p.order_id = d.order_id),
agg AS (
  SELECT customer_id, COUNT(*) AS orders, SUM(lines) AS pizzas,
         COUNT(*) FILTER (WHERE d_order IS NOT NULL AND cancellation IS NULL) AS delivered,
         COUNT(*) FILTER (WHERE cancellation IS NOT NULL) AS cancelled,
         MIN(first_t) AS first_order_time, MAX(last_t) AS last_order_time,
         SUM(CAST(distance * 10 AS BIGINT)) FILTER (WHERE d_order IS NOT NULL AND cancellation IS NULL) AS s,
         COUNT(distance) FILTER (WHERE d_order IS NOT NULL AND cancellation IS NULL) AS c
  FROM j GROUP BY customer_id)
SELECT customer_id, orders, pizzas, delivered, cancelled, first_order_time, last_order_time,
       CASE WHEN c > 0 THEN sign(s) * ((2 * abs(s) * 10 + c) // (2 * c)) / 100.0 END AS avg_distance
FROM agg
