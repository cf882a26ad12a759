WITH tok AS (
  SELECT TRY_CAST(unnest(list_filter(list_transform(string_split(exclusions, ','), lambda x: trim(x)), lambda x: x <> '')) AS BIGINT) AS id
  FROM pizza_order_lines),
c AS (SELECT p.topping_name, COUNT(*) AS n FROM tok JOIN pizza_toppings p ON tok.id = p.topping_id GROUP BY 1)
SELECT (SELECT topping_name FROM c ORDER BY n DESC, topping_name ASC LIMIT 1) AS most_common_exclusion
