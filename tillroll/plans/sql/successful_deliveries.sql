SELECT COUNT(*) AS count_successful_delivery FROM pizza_deliveries WHERE cancellation IS NULL
