WITH c AS (SELECT lower(trim(cancellation)) AS reason, runner_id FROM pizza_deliveries WHERE cancellation IS NOT NULL),
t AS (SELECT COUNT(*) AS total FROM c)
SELECT reason, COUNT(*) AS cancelled_orders, COUNT(DISTINCT runner_id) AS runners,
       ((2 * COUNT(*) * 100 * 100 + MAX(t.total)) // (2 * MAX(t.total))) / 100.0 AS share
FROM c, t GROUP BY reason
