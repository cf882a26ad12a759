SELECT CAST(hour(order_time) AS INTEGER) AS order_hour, COUNT(*) AS count_pizza
FROM pizza_order_lines GROUP BY 1
