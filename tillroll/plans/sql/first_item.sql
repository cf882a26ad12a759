WITH first_day AS (
  SELECT customer_id, MIN(order_date) AS d FROM diner_purchases GROUP BY customer_id),
pick AS (
  SELECT s.customer_id,
         CASE WHEN COUNT(*) FILTER (WHERE s.product_id IS NULL) = COUNT(*) THEN NULL
              ELSE MIN(s.product_id) END AS product_id
  FROM diner_purchases s JOIN first_day f ON s.customer_id = f.customer_id AND s.order_date = f.d
  GROUP BY s.customer_id)
SELECT p.customer_id, m.product_name AS first_ordered_product
FROM pick p JOIN diner_menu m ON p.product_id = m.product_id
