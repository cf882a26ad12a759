WITH l AS (
  SELECT order_id, min(order_time) AS t, count(DISTINCT customer_id) AS customers, count(DISTINCT order_time) AS times FROM pizza_order_lines GROUP BY 1)
SELECT order_id, 'no_delivery' AS problem FROM l WHERE order_id NOT IN (SELECT order_id FROM pizza_deliveries)
UNION SELECT order_id, 'no_lines' FROM pizza_deliveries WHERE order_id NOT IN (SELECT order_id FROM l)
UNION SELECT order_id, 'unknown_order' FROM runner_ratings
  WHERE order_id NOT IN (SELECT order_id FROM l) AND order_id NOT IN (SELECT order_id FROM pizza_deliveries)
UNION SELECT order_id, 'mixed_customer' FROM l WHERE customers > 1
UNION SELECT order_id, 'mixed_time' FROM l WHERE times > 1
UNION SELECT l.order_id, 'early_pickup' FROM l JOIN pizza_deliveries d ON d.order_id = l.order_id AND d.pickup_time < l.t
