SELECT strftime(order_time, '%a') AS day_name, COUNT(DISTINCT order_id) AS count_order
FROM pizza_order_lines GROUP BY 1
