WITH d AS (
  SELECT runner_id, COUNT(*) AS orders, COUNT(*) FILTER (WHERE cancellation IS NULL) AS delivered,
         CAST(SUM(distance) FILTER (WHERE cancellation IS NULL) AS DECIMAL(38,1)) AS total_distance
  FROM pizza_deliveries GROUP BY runner_id),
t AS (SELECT order_id, MIN(order_time) AS order_time FROM pizza_order_lines GROUP BY order_id),
p AS (
  SELECT dd.runner_id, SUM(date_diff('minute', t.order_time, dd.pickup_time)) AS s, COUNT(*) AS c
  FROM t JOIN pizza_deliveries dd ON t.order_id = dd.order_id
  WHERE dd.cancellation IS NULL AND dd.pickup_time IS NOT NULL GROUP BY dd.runner_id),
v AS (
  SELECT r.* FROM runner_ratings r JOIN pizza_deliveries d ON r.order_id = d.order_id
  WHERE d.cancellation IS NULL AND r.ratings BETWEEN 1 AND 5),
last_t AS (SELECT order_id, MAX(rated_at) AS t FROM v GROUP BY order_id),
lr AS (SELECT v.order_id, MAX(v.ratings) AS ratings FROM v JOIN last_t ON v.order_id = last_t.order_id AND v.rated_at = last_t.t GROUP BY v.order_id),
rr AS (SELECT dd.runner_id, SUM(lr.ratings) AS s, COUNT(*) AS c FROM lr JOIN pizza_deliveries dd ON lr.order_id = dd.order_id GROUP BY dd.runner_id)
SELECT c.runner_id, c.registration_date, COALESCE(d.orders, 0) AS orders, COALESCE(d.delivered, 0) AS delivered,
       CASE WHEN d.orders > 0 THEN ((2 * d.delivered * 100 * 100 + d.orders) // (2 * d.orders)) / 100.0 END AS success_pct,
       CASE WHEN p.c > 0 THEN CAST(sign(p.s) * ((2 * abs(p.s) + p.c) // (2 * p.c)) AS DOUBLE) END AS avg_pickup_min,
       d.total_distance,
       CASE WHEN rr.c > 0 THEN ((2 * rr.s * 100 + rr.c) // (2 * rr.c)) / 100.0 END AS avg_rating
FROM pizza_couriers c
LEFT JOIN d ON c.runner_id = d.runner_id
LEFT JOIN p ON c.runner_id = p.runner_id
LEFT JOIN rr ON c.runner_id = rr.runner_id
