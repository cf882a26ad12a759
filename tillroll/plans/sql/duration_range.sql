SELECT CAST(MAX(duration) - MIN(duration) AS INTEGER) AS max_duration_diff_in_min FROM pizza_deliveries
