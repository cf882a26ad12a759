WITH sz AS (SELECT order_id, MIN(order_time) AS order_time, COUNT(*) AS x FROM pizza_order_lines GROUP BY order_id),
p AS (
  SELECT CAST(sz.x AS DOUBLE) AS x, CAST(date_diff('second', sz.order_time, d.pickup_time) AS DOUBLE) AS y
  FROM sz JOIN pizza_deliveries d ON sz.order_id = d.order_id
  WHERE d.cancellation IS NULL AND d.pickup_time IS NOT NULL)
SELECT COUNT(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2 FROM p
