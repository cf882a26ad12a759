WITH s AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, product_id, any_value(product_name) AS product_name, count(*) AS items, count(*) * any_value(price) AS amount
  FROM diner_purchases JOIN diner_menu USING (product_id) GROUP BY 1, 2)
SELECT s.month, s.product_id, s.product_name, s.items, s.amount,
  round(100 * s.amount / nullif((SELECT sum(amount) FROM s x WHERE x.month = s.month), 0), 2) AS share, p.amount AS previous_amount
FROM s LEFT JOIN s p ON p.product_id = s.product_id AND p.month + INTERVAL 1 MONTH = s.month
