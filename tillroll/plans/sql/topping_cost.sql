WITH l AS (
  SELECT CAST(date_trunc('month', order_time) AS DATE) AS month, l.pizza_id, r.toppings, exclusions, extras
  FROM pizza_order_lines l JOIN pizza_recipes r ON r.pizza_id = l.pizza_id
  WHERE order_id IN (SELECT order_id FROM pizza_deliveries WHERE cancellation IS NULL)),
t AS (
  SELECT month, pizza_id, TRY_CAST(trim(unnest(string_split(toppings, ','))) AS BIGINT) AS id, 1 AS n FROM l
  UNION ALL SELECT month, pizza_id, TRY_CAST(trim(unnest(string_split(extras, ','))) AS BIGINT), 1 FROM l
  UNION ALL SELECT month, pizza_id, TRY_CAST(trim(unnest(string_split(exclusions, ','))) AS BIGINT), -1 FROM l),
c AS (
  SELECT month, pizza_id, sum(n * unit_cost) AS cost, sum(n) FILTER (unit_cost IS NULL) AS unknown
  FROM t JOIN pizza_toppings p ON p.topping_id = id LEFT JOIN pizza_topping_costs k ON k.topping_id = id GROUP BY 1, 2)
SELECT month, pizza_id, (SELECT count(*) FROM l WHERE l.month = m.month AND l.pizza_id = m.pizza_id) AS pizzas,
  coalesce(cost, 0) AS topping_cost, coalesce(unknown, 0) AS uncosted_portions
FROM (SELECT DISTINCT month, pizza_id FROM l) m LEFT JOIN c USING (month, pizza_id)
