WITH a AS (SELECT runner_id, COUNT(*) AS n, COUNT(cancellation) AS c FROM pizza_deliveries GROUP BY runner_id),
q AS (SELECT runner_id FROM a WHERE ((2 * (n - c) * 100 * 100 + n) // (2 * n)) < 10000)
SELECT d.runner_id, d.order_id, d.cancellation,
       CAST(RANK() OVER (PARTITION BY d.runner_id ORDER BY d.pickup_time ASC NULLS LAST) AS INTEGER) AS number_of_cancellation
FROM pizza_deliveries d WHERE d.cancellation IS NOT NULL AND d.runner_id IN (SELECT runner_id FROM q)
