WITH v AS (
  SELECT r.*, d.runner_id FROM runner_ratings r JOIN pizza_deliveries d ON r.order_id = d.order_id
  WHERE d.cancellation IS NULL AND r.ratings BETWEEN 1 AND 5),
last_t AS (SELECT order_id, MAX(rated_at) AS t FROM v GROUP BY order_id),
latest AS (
  SELECT v.order_id, MAX(v.runner_id) AS runner_id, MAX(v.ratings) AS ratings, MAX(v.rated_at) AS rated_at
  FROM v JOIN last_t ON v.order_id = last_t.order_id AND v.rated_at = last_t.t GROUP BY v.order_id),
daily AS (
  SELECT runner_id, CAST(rated_at AS DATE) AS rated_date, COUNT(*) AS ratings, SUM(ratings) AS s
  FROM latest GROUP BY 1, 2),
rolled AS (
  SELECT runner_id, rated_date, ratings,
         SUM(s) OVER w AS ws, SUM(ratings) OVER w AS wn
  FROM daily
  WINDOW w AS (PARTITION BY runner_id ORDER BY rated_date RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW))
SELECT runner_id, rated_date, ratings, ((2 * ws * 100 + wn) // (2 * wn)) / 100.0 AS rolling_avg_rating FROM rolled
