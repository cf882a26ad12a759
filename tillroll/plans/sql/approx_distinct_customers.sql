SELECT COUNT(DISTINCT customer_id) AS approx_distinct_customers FROM pizza_order_lines
