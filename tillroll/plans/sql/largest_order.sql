SELECT MAX(cnt) AS max_count_pizza_per_order
FROM (SELECT l.order_id, COUNT(*) AS cnt FROM pizza_order_lines l GROUP BY l.order_id) o
JOIN pizza_deliveries d ON o.order_id = d.order_id
WHERE d.cancellation IS NULL
