SELECT CAST(date_trunc('month', s.order_date) AS DATE) AS month,
       CASE WHEN s.order_date < j.join_date THEN 'before' ELSE 'member' END AS period,
       COUNT(DISTINCT s.customer_id) AS customers, COUNT(*) AS items,
       COUNT(DISTINCT (s.customer_id, s.order_date)) AS visit_days,
       CAST(SUM(m.price) AS DECIMAL(38,2)) AS amount
FROM diner_purchases s
JOIN diner_members j ON s.customer_id = j.customer_id
LEFT JOIN diner_menu m ON s.product_id = m.product_id
GROUP BY 1, 2
