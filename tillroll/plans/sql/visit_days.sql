SELECT customer_id, COUNT(DISTINCT order_date) AS number_of_day
FROM diner_purchases GROUP BY customer_id
