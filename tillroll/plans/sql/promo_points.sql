SELECT s.customer_id,
       CAST(SUM(m.price * CASE WHEN s.order_date - j.join_date BETWEEN 0 AND 6 THEN 20
                               WHEN s.product_id = 2 THEN 20 ELSE 10 END) AS DECIMAL(38,2)) AS jan_point
FROM diner_purchases s
JOIN diner_members j ON s.customer_id = j.customer_id
LEFT JOIN diner_menu m ON s.product_id = m.product_id
WHERE month(s.order_date) = 1
GROUP BY s.customer_id
