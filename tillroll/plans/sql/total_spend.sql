SELECT s.customer_id, CAST(SUM(m.price) AS DECIMAL(38,2)) AS total_amount
FROM diner_purchases s JOIN diner_menu m ON s.product_id = m.product_id
GROUP BY s.customer_id
