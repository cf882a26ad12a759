SELECT COUNT(DISTINCT order_id) AS count_distinct_orders FROM pizza_order_lines
