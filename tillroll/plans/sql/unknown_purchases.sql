SELECT s.customer_id, s.order_date, s.product_id, 'unknown_product' AS reason
FROM diner_purchases s LEFT JOIN diner_menu m ON s.product_id = m.product_id
WHERE m.product_id IS NULL
