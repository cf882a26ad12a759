SELECT COUNT(*) AS count_pizza_delivered_both_exclusions_and_extras
FROM pizza_order_lines l JOIN pizza_deliveries d ON l.order_id = d.order_id
WHERE d.cancellation IS NULL AND l.exclusions IS NOT NULL AND l.extras IS NOT NULL
