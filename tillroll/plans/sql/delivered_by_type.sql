SELECT n.pizza_name, COUNT(*) AS count_pizza_delivered
FROM pizza_order_lines l
JOIN pizza_deliveries d ON l.order_id = d.order_id
JOIN pizza_names n ON l.pizza_id = n.pizza_id
WHERE d.cancellation IS NULL
GROUP BY n.pizza_name
