SELECT CAST(SUM(CASE n.pizza_name WHEN 'Meatlovers' THEN 12 WHEN 'Vegetarian' THEN 10 END) AS BIGINT) AS total_revenue
FROM pizza_order_lines l
JOIN pizza_deliveries d ON l.order_id = d.order_id
JOIN pizza_names n ON l.pizza_id = n.pizza_id
WHERE d.cancellation IS NULL
