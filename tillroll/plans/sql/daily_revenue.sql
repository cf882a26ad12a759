WITH dl AS (
  SELECT l.order_id, CAST(l.order_time AS DATE) AS order_date,
         COALESCE(CASE n.pizza_name WHEN 'Meatlovers' THEN 12 WHEN 'Vegetarian' THEN 10 END, 0) AS price,
         COALESCE(len(list_filter(list_transform(string_split(l.extras, ','), lambda x: trim(x)), lambda x: x <> '')), 0) AS ex
  FROM pizza_order_lines l
  JOIN pizza_deliveries d ON l.order_id = d.order_id
  LEFT JOIN pizza_names n ON l.pizza_id = n.pizza_id
  WHERE d.cancellation IS NULL),
per_day AS (SELECT order_date, COUNT(*) AS pizzas, SUM(price) AS revenue, SUM(ex) AS extras FROM dl GROUP BY 1),
dist AS (
  SELECT o.order_date, CAST(SUM(d.distance) AS DECIMAL(38,1)) AS km
  FROM (SELECT DISTINCT order_id, order_date FROM dl) o JOIN pizza_deliveries d ON o.order_id = d.order_id GROUP BY 1)
SELECT p.order_date, p.pizzas, CAST(p.revenue AS BIGINT) AS revenue, CAST(p.extras AS BIGINT) AS extras,
       dist.km AS distance_km, CAST(p.revenue - 0.30 * dist.km AS DECIMAL(38,2)) AS net_profit
FROM per_day p JOIN dist ON p.order_date = dist.order_date
