WITH v AS (
  SELECT r.* FROM runner_ratings r JOIN pizza_deliveries d ON r.order_id = d.order_id
  WHERE d.cancellation IS NULL AND r.ratings BETWEEN 1 AND 5),
last_t AS (SELECT order_id, MAX(rated_at) AS t FROM v GROUP BY order_id)
SELECT v.order_id, MAX(v.ratings) AS ratings, MAX(v.rated_at) AS rated_at
FROM v JOIN last_t ON v.order_id = last_t.order_id AND v.rated_at = last_t.t
GROUP BY v.order_id
