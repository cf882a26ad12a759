WITH dl AS (
  SELECT l.*, CASE n.pizza_name WHEN 'Meatlovers' THEN 12 WHEN 'Vegetarian' THEN 10 END AS price
  FROM pizza_order_lines l
  JOIN pizza_deliveries d ON l.order_id = d.order_id
  LEFT JOIN pizza_names n ON l.pizza_id = n.pizza_id
  WHERE d.cancellation IS NULL)
SELECT CAST(SUM(price) + COALESCE(SUM(len(list_filter(list_transform(string_split(extras, ','), lambda x: trim(x)), lambda x: x <> ''))), 0) AS BIGINT) AS total_revenue
FROM dl
