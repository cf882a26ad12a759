SELECT runner_id, CAST(pickup_time AS DATE) AS pickup_date, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE cancellation IS NULL) AS delivered,
       CAST(SUM(distance) FILTER (WHERE cancellation IS NULL) AS DECIMAL(38,1)) AS distance_km
FROM pizza_deliveries WHERE pickup_time IS NOT NULL
GROUP BY 1, 2
