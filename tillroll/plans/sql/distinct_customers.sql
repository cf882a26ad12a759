SELECT COUNT(DISTINCT customer_id) AS count_distinct_customers FROM pizza_order_lines
