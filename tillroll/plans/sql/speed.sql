SELECT CAST(RANK() OVER (PARTITION BY runner_id ORDER BY pickup_time ASC NULLS LAST) AS INTEGER) AS number_of_pickup,
       runner_id, distance, duration,
       CASE WHEN duration <> 0 THEN sign(distance) * ((2 * abs(CAST(distance * 10 AS BIGINT)) * 6 * 100 + duration) // (2 * duration)) / 100.0 END
         AS speed_km_per_hour
FROM pizza_deliveries WHERE cancellation IS NULL
