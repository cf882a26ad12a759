SELECT date_trunc('hour', order_time) AS window_start, date_trunc('hour', order_time) + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS pizzas, COUNT(DISTINCT order_id) AS orders
FROM pizza_order_lines GROUP BY 1, 2
