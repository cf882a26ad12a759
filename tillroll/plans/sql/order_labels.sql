WITH lists AS (
  SELECT DISTINCT s FROM (SELECT exclusions AS s FROM pizza_order_lines UNION ALL SELECT extras FROM pizza_order_lines)
  WHERE s IS NOT NULL),
tok AS (
  SELECT l.s, t.pos, TRY_CAST(t.tok AS BIGINT) AS id
  FROM lists l,
       LATERAL (SELECT unnest(list_filter(list_transform(string_split(l.s, ','), lambda x: trim(x)), lambda x: x <> '')) AS tok,
                       generate_subscripts(list_filter(list_transform(string_split(l.s, ','), lambda x: trim(x)), lambda x: x <> ''), 1) AS pos) t),
decoded AS (
  SELECT tok.s, string_agg(p.topping_name, ', ' ORDER BY tok.pos) AS names
  FROM tok JOIN pizza_toppings p ON tok.id = p.topping_id GROUP BY tok.s)
SELECT l.order_id, l.customer_id, l.pizza_id, l.order_time, l.exclusions, l.extras,
       n.pizza_name || COALESCE(' - Exclude ' || dx.names, '') || COALESCE(' - Extra ' || de.names, '') AS order_item
FROM pizza_order_lines l
JOIN pizza_names n ON l.pizza_id = n.pizza_id
LEFT JOIN decoded dx ON l.exclusions = dx.s
LEFT JOIN decoded de ON l.extras = de.s
