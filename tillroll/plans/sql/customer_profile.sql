WITH priced AS (
  SELECT s.customer_id, s.order_date, m.product_name, m.price, j.join_date
  FROM diner_purchases s
  LEFT JOIN diner_menu m ON s.product_id = m.product_id
  LEFT JOIN diner_members j ON s.customer_id = j.customer_id)
SELECT customer_id,
       CAST(SUM(price) AS DECIMAL(38,2)) AS total_amount,
       COUNT(DISTINCT order_date) AS number_of_day,
       CAST(SUM(price * CASE WHEN product_name = 'sushi' THEN 20 ELSE 10 END) AS DECIMAL(38,2)) AS total_point,
       CASE WHEN MAX(join_date) IS NOT NULL THEN 'Y' ELSE 'N' END AS is_member,
       MAX(join_date) AS join_date,
       CAST(SUM(price) FILTER (WHERE order_date < join_date) AS DECIMAL(38,2)) AS pre_member_amount
FROM priced GROUP BY customer_id
