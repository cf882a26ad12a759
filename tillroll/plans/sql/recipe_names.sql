WITH tok AS (
  SELECT r.pizza_id, t.pos, TRY_CAST(t.tok AS BIGINT) AS id
  FROM pizza_recipes r,
       LATERAL (SELECT unnest(list_filter(list_transform(string_split(r.toppings, ','), lambda x: trim(x)), lambda x: x <> '')) AS tok,
                       generate_subscripts(list_filter(list_transform(string_split(r.toppings, ','), lambda x: trim(x)), lambda x: x <> ''), 1) AS pos) t)
SELECT n.pizza_name, string_agg(p.topping_name, ', ' ORDER BY tok.pos) AS name_list_of_ingredient
FROM tok JOIN pizza_toppings p ON tok.id = p.topping_id
JOIN pizza_names n ON tok.pizza_id = n.pizza_id
GROUP BY n.pizza_id, n.pizza_name
