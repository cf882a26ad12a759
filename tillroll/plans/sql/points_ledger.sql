WITH d AS (
  SELECT customer_id, order_date, coalesce(sum(price * CASE WHEN product_name = 'sushi' THEN 20 ELSE 10 END), 0) AS points_earned
  FROM diner_purchases LEFT JOIN diner_menu USING (product_id) GROUP BY 1, 2)
SELECT a.customer_id, a.order_date, a.points_earned, sum(b.points_earned) AS balance
FROM d a JOIN d b ON a.customer_id = b.customer_id AND b.order_date <= a.order_date GROUP BY 1, 2, 3
