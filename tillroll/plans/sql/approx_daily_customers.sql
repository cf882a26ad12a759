SELECT order_date, COUNT(DISTINCT customer_id) AS approx_customers FROM diner_purchases GROUP BY order_date
