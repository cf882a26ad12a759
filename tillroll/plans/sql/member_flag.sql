SELECT s.customer_id, s.order_date, m.product_name, m.price,
       CASE WHEN s.order_date >= j.join_date THEN 'Y' ELSE 'N' END AS member
FROM diner_purchases s
JOIN diner_menu m ON s.product_id = m.product_id
LEFT JOIN diner_members j ON s.customer_id = j.customer_id
