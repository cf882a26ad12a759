SELECT s.customer_id, COUNT(*) AS item_count, CAST(SUM(m.price) AS DECIMAL(38,2)) AS amount_spent
FROM diner_purchases s
JOIN diner_members j ON s.customer_id = j.customer_id
JOIN diner_menu m ON s.product_id = m.product_id
WHERE s.order_date < j.join_date
GROUP BY s.customer_id
