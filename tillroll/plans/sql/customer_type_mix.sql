SELECT l.customer_id, n.pizza_name, COUNT(*) AS count_pizza_ordered
FROM pizza_order_lines l JOIN pizza_names n ON l.pizza_id = n.pizza_id
GROUP BY l.customer_id, n.pizza_name
