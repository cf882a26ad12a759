WITH a AS (SELECT runner_id, COUNT(*) AS n, COUNT(cancellation) AS c FROM pizza_deliveries GROUP BY runner_id)
SELECT runner_id, ((2 * (n - c) * 100 * 100 + n) // (2 * n)) / 100.0 AS successful_delivery_percentage FROM a
