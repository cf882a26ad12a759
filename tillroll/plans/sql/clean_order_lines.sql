WITH tok AS (
  SELECT DISTINCT s, t FROM (
    SELECT s, unnest(list_filter(list_transform(string_split(s, ','), lambda x: trim(x)), lambda x: x <> '')) AS t
    FROM (SELECT exclusions AS s FROM pizza_order_lines UNION SELECT extras FROM pizza_order_lines) WHERE s IS NOT NULL)),
st AS (
  SELECT s, bool_or(NOT regexp_full_match(t, '[+-]?[0-9]+')
                    OR TRY_CAST(t AS BIGINT) IS NULL
                    OR TRY_CAST(t AS BIGINT) NOT IN (SELECT topping_id FROM pizza_toppings)) AS rejected
  FROM tok GROUP BY s)
SELECT l.order_id, l.customer_id, l.pizza_id, l.exclusions, l.extras, l.order_time
FROM pizza_order_lines l LEFT JOIN st sx ON l.exclusions = sx.s LEFT JOIN st se ON l.extras = se.s
WHERE l.pizza_id IN (SELECT pizza_id FROM pizza_names) AND NOT COALESCE(sx.rejected, false) AND NOT COALESCE(se.rejected, false)
