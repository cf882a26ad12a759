SELECT strftime(order_time, '%a') AS day_name, CAST(hour(order_time) AS INTEGER) AS order_hour,
       COUNT(DISTINCT order_id) AS orders, COUNT(*) AS pizzas
FROM pizza_order_lines GROUP BY 1, 2
