WITH v AS (
  SELECT r.* FROM runner_ratings r JOIN pizza_deliveries d ON r.order_id = d.order_id
  WHERE d.cancellation IS NULL AND r.ratings BETWEEN 1 AND 5),
last_t AS (SELECT order_id, MAX(rated_at) AS t FROM v GROUP BY order_id),
rt AS (SELECT v.order_id, MAX(v.ratings) AS ratings FROM v JOIN last_t ON v.order_id = last_t.order_id AND v.rated_at = last_t.t GROUP BY v.order_id),
o AS (SELECT order_id, arg_min(customer_id, (order_time, customer_id)) AS customer_id, MIN(order_time) AS order_time, COUNT(*) AS n
      FROM pizza_order_lines GROUP BY order_id)
SELECT o.customer_id, rt.order_id, d.runner_id, rt.ratings, o.order_time, d.pickup_time,
       date_diff('minute', o.order_time, d.pickup_time) AS time_between_order_and_pickup,
       d.duration AS delivery_duration,
       CASE WHEN d.duration <> 0 THEN ((2 * CAST(d.distance * 10 AS BIGINT) * 6 * 100 + d.duration) // (2 * d.duration)) / 100.0 END AS avg_speed_km_per_hr,
       o.n AS total_no_of_pizza_per_order
FROM rt JOIN o ON rt.order_id = o.order_id JOIN pizza_deliveries d ON rt.order_id = d.order_id
