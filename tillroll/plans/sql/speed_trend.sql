WITH f AS (
  SELECT runner_id, pickup_time, CAST(distance AS DOUBLE) / (duration / 60.0) AS y
  FROM pizza_deliveries
  WHERE cancellation IS NULL AND distance IS NOT NULL AND duration > 0 AND pickup_time IS NOT NULL),
r AS (SELECT runner_id, y, CAST(RANK() OVER (PARTITION BY runner_id ORDER BY pickup_time) AS DOUBLE) AS x FROM f)
SELECT runner_id, COUNT(*) AS n, regr_slope(y, x) AS slope FROM r GROUP BY runner_id
