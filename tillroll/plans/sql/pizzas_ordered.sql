SELECT COUNT(*) AS count_pizza_order FROM pizza_order_lines
