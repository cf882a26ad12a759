SELECT l.customer_id,
       CASE WHEN l.exclusions IS NULL AND l.extras IS NULL THEN 'No Changes' ELSE 'At least 1 change' END AS change_on_pizza,
       COUNT(*) AS count_pizza_delivered
FROM pizza_order_lines l JOIN pizza_deliveries d ON l.order_id = d.order_id
WHERE d.cancellation IS NULL
GROUP BY 1, 2
