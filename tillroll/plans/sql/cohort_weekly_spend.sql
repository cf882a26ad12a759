SELECT CAST(date_trunc('week', j.join_date) AS DATE) AS cohort_week,
       CAST(floor((s.order_date - j.join_date) / 7) AS INTEGER) AS week_offset,
       COUNT(DISTINCT s.customer_id) AS customers,
       CAST(SUM(m.price) AS DECIMAL(38,2)) AS amount
FROM diner_purchases s
JOIN diner_members j ON s.customer_id = j.customer_id
LEFT JOIN diner_menu m ON s.product_id = m.product_id
WHERE s.order_date >= j.join_date
GROUP BY 1, 2
