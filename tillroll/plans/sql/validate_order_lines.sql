WITH tok AS (
  SELECT DISTINCT s, t FROM (
    SELECT s, unnest(list_filter(list_transform(string_split(s, ','), lambda x: trim(x)), lambda x: x <> '')) AS t
    FROM (SELECT exclusions AS s FROM pizza_order_lines UNION SELECT extras FROM pizza_order_lines) WHERE s IS NOT NULL)),
st AS (
  SELECT s, bool_or(NOT regexp_full_match(t, '[+-]?[0-9]+')) AS bad,
         bool_or(regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) NOT IN (SELECT topping_id FROM pizza_toppings)
                 OR (regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NULL)) AS unknown
  FROM tok GROUP BY s),
c AS (
  SELECT l.*,
         CASE WHEN l.pizza_id NOT IN (SELECT pizza_id FROM pizza_names) THEN 'unknown_pizza'
              WHEN COALESCE(sx.bad, false) OR COALESCE(se.bad, false) THEN 'bad_token'
              WHEN COALESCE(sx.unknown, false) OR COALESCE(se.unknown, false) THEN 'unknown_topping' END AS reason
  FROM pizza_order_lines l LEFT JOIN st sx ON l.exclusions = sx.s LEFT JOIN st se ON l.extras = se.s)
SELECT order_id, customer_id, pizza_id, exclusions, extras, order_time, reason FROM c WHERE reason IS NOT NULL
