WITH dl AS (
  SELECT l.* FROM pizza_order_lines l JOIN pizza_deliveries d ON l.order_id = d.order_id
  WHERE d.cancellation IS NULL AND l.pizza_id IN (SELECT pizza_id FROM pizza_recipes)),
t AS (
  SELECT TRY_CAST(unnest(list_filter(list_transform(string_split(r.toppings, ','), lambda x: trim(x)), lambda x: x <> '')) AS BIGINT) AS id, 1 AS d
  FROM dl JOIN pizza_recipes r ON dl.pizza_id = r.pizza_id
  UNION ALL
  SELECT TRY_CAST(unnest(list_filter(list_transform(string_split(extras, ','), lambda x: trim(x)), lambda x: x <> '')) AS BIGINT), 1 FROM dl
  UNION ALL
  SELECT TRY_CAST(unnest(list_filter(list_transform(string_split(exclusions, ','), lambda x: trim(x)), lambda x: x <> '')) AS BIGINT), -1 FROM dl)
SELECT p.topping_name, SUM(t.d) AS total_qty FROM t JOIN pizza_toppings p ON t.id = p.topping_id GROUP BY 1
