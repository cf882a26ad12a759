WITH c AS (
  SELECT customer_id, max(order_date) AS last, count(DISTINCT order_date) AS visits, CAST(coalesce(sum(price), 0) AS DECIMAL(38, 2)) AS amount
  FROM diner_purchases LEFT JOIN diner_menu USING (product_id) GROUP BY customer_id),
m AS (SELECT customer_id, CAST((SELECT max(order_date) FROM diner_purchases) - last AS INTEGER) AS recency_days, visits, amount FROM c)
SELECT customer_id, recency_days, visits, amount,
  1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
  1 + 5 * (rank() OVER (ORDER BY visits) - 1) // count(*) OVER () AS frequency_score,
  1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS spend_score
FROM m
