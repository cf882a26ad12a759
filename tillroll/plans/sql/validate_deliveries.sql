SELECT d.*,
       CASE WHEN c.runner_id IS NULL THEN 'unknown_runner'
            WHEN d.cancellation IS NULL AND (d.pickup_time IS NULL OR d.distance IS NULL OR d.duration IS NULL) THEN 'incomplete_delivery'
            WHEN d.duration = 0 THEN 'zero_duration' END AS reason
FROM pizza_deliveries d LEFT JOIN pizza_couriers c ON d.runner_id = c.runner_id
WHERE c.runner_id IS NULL
   OR (d.cancellation IS NULL AND (d.pickup_time IS NULL OR d.distance IS NULL OR d.duration IS NULL))
   OR d.duration = 0
