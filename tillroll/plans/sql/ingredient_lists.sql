WITH rtok AS (
  SELECT r.pizza_id, TRY_CAST(unnest(list_filter(list_transform(string_split(r.toppings, ','), lambda x: trim(x)), lambda x: x <> '')) AS BIGINT) AS id
  FROM pizza_recipes r),
rknown AS (SELECT rtok.pizza_id, rtok.id, p.topping_name FROM rtok JOIN pizza_toppings p ON rtok.id = p.topping_id),
defaults AS (
  SELECT k.pizza_id, n.pizza_name, string_agg(k.topping_name, ', ' ORDER BY k.topping_name) AS dflt
  FROM rknown k JOIN pizza_names n ON k.pizza_id = n.pizza_id GROUP BY k.pizza_id, n.pizza_name),
variants AS (
  SELECT DISTINCT pizza_id, exclusions, extras FROM pizza_order_lines
  WHERE (exclusions IS NOT NULL OR extras IS NOT NULL) AND pizza_id IN (SELECT pizza_id FROM defaults)),
deltas AS (
  SELECT v.pizza_id, v.exclusions, v.extras, k.id, 1 AS d FROM variants v JOIN rknown k ON v.pizza_id = k.pizza_id
  UNION ALL
  SELECT pizza_id, exclusions, extras, id, 1 FROM (
    SELECT DISTINCT pizza_id, exclusions, extras,
           TRY_CAST(unnest(list_filter(list_transform(string_split(extras, ','), lambda x: trim(x)), lambda x: x <> '')) AS BIGINT) AS id
    FROM variants)
  UNION ALL
  SELECT pizza_id, exclusions, extras, id, -1 FROM (
    SELECT DISTINCT pizza_id, exclusions, extras,
           TRY_CAST(unnest(list_filter(list_transform(string_split(exclusions, ','), lambda x: trim(x)), lambda x: x <> '')) AS BIGINT) AS id
    FROM variants)),
net AS (
  SELECT x.pizza_id, x.exclusions, x.extras, p.topping_name, SUM(x.d) AS q
  FROM deltas x JOIN pizza_toppings p ON x.id = p.topping_id
  GROUP BY 1, 2, 3, 4 HAVING SUM(x.d) > 0),
rendered AS (
  SELECT pizza_id, exclusions, extras,
         string_agg(CASE WHEN q > 1 THEN CAST(q AS VARCHAR) || 'x' || topping_name ELSE topping_name END, ', '
                    ORDER BY topping_name) AS lst
  FROM net GROUP BY 1, 2, 3)
SELECT l.order_id, l.customer_id, l.pizza_id, l.order_time, l.exclusions, l.extras,
       d.pizza_name || ': ' || COALESCE(r.lst, d.dflt) AS ingredient_list
FROM pizza_order_lines l
JOIN defaults d ON l.pizza_id = d.pizza_id
LEFT JOIN rendered r ON l.pizza_id = r.pizza_id AND l.exclusions IS NOT DISTINCT FROM r.exclusions
     AND l.extras IS NOT DISTINCT FROM r.extras AND (l.exclusions IS NOT NULL OR l.extras IS NOT NULL)
