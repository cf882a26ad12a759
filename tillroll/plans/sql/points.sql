SELECT s.customer_id,
       CAST(SUM(CASE WHEN m.product_name = 'sushi' THEN m.price * 20 ELSE m.price * 10 END) AS DECIMAL(38,2)) AS total_point
FROM diner_purchases s LEFT JOIN diner_menu m ON s.product_id = m.product_id
GROUP BY s.customer_id
