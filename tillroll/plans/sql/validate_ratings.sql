WITH j AS (
  SELECT r.*, d.order_id AS d_order, d.cancellation,
         CASE WHEN d.order_id IS NULL THEN 'unknown_order'
              WHEN d.cancellation IS NOT NULL THEN 'not_delivered'
              WHEN r.ratings IS NULL OR r.ratings NOT BETWEEN 1 AND 5 THEN 'out_of_range' END AS reason
  FROM runner_ratings r LEFT JOIN pizza_deliveries d ON r.order_id = d.order_id),
dup AS (
  SELECT order_id, ratings, rated_at,
         ROW_NUMBER() OVER (PARTITION BY order_id, ratings, rated_at) AS copy_no
  FROM j WHERE reason IS NULL)
SELECT order_id, ratings, rated_at, reason FROM j WHERE reason IS NOT NULL
UNION ALL
SELECT order_id, ratings, rated_at, 'duplicate' FROM dup WHERE copy_no > 1
