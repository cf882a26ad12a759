WITH road AS (
  SELECT runner_id, pickup_time AS s, pickup_time + duration * INTERVAL 1 MINUTE AS e
  FROM pizza_deliveries WHERE cancellation IS NULL AND pickup_time IS NOT NULL AND duration > 0),
hours AS (
  SELECT *, unnest(generate_series(date_trunc('hour', s), date_trunc('hour', e - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour_start FROM road),
pieces AS (SELECT hour_start, runner_id, greatest(s, hour_start) AS s, e FROM hours),
at_start AS (
  SELECT a.hour_start, a.s, count(*) AS n
  FROM (SELECT DISTINCT hour_start, s FROM pieces) a JOIN pieces b ON a.hour_start = b.hour_start AND b.s <= a.s AND a.s < b.e GROUP BY 1, 2)
SELECT hour_start, count(*) AS deliveries, count(DISTINCT runner_id) AS couriers,
  (SELECT max(n) FROM at_start m WHERE m.hour_start = p.hour_start) AS peak
FROM pieces p GROUP BY hour_start
