WITH l AS (
  SELECT order_id, min(order_time) AS order_time, count(*) AS pizzas,
    sum(CASE pizza_name WHEN 'Meatlovers' THEN 12 WHEN 'Vegetarian' THEN 10 ELSE 0 END) AS earned
  FROM pizza_order_lines LEFT JOIN pizza_names USING (pizza_id) GROUP BY 1),
r AS (
  SELECT order_id, ratings, row_number() OVER (PARTITION BY order_id ORDER BY rated_at DESC, ratings DESC) AS k
  FROM runner_ratings WHERE ratings BETWEEN 1 AND 5),
f AS (
  SELECT l.*, d.runner_id, d.distance, d.order_id IS NOT NULL AND d.cancellation IS NULL AS ok,
    CASE WHEN d.order_id IS NULL THEN 'unassigned' WHEN d.cancellation IS NULL THEN 'delivered' ELSE 'cancelled' END AS status
  FROM l LEFT JOIN pizza_deliveries d ON d.order_id = l.order_id)
SELECT f.order_id, (SELECT min(customer_id) FROM pizza_order_lines x WHERE x.order_id = f.order_id AND x.order_time = f.order_time) AS customer_id,
  order_time, pizzas, status, runner_id, distance, CASE WHEN ok THEN ratings END AS ratings, CASE WHEN ok THEN earned ELSE 0 END AS revenue,
  CASE WHEN ok THEN coalesce(0.30 * distance, 0) ELSE 0 END AS courier_pay,
  CASE WHEN ok THEN earned - coalesce(0.30 * distance, 0) ELSE 0 END AS profit
FROM f LEFT JOIN r ON r.order_id = f.order_id AND k = 1
