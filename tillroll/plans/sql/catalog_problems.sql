WITH tok AS (
  SELECT pizza_id, trim(t) AS t FROM (
    SELECT pizza_id, unnest(string_split(toppings, ',')) AS t FROM pizza_recipes) WHERE trim(t) <> '')
SELECT pizza_id, 'no_recipe' AS problem, CAST(NULL AS VARCHAR) AS topping_token FROM pizza_names
WHERE pizza_id NOT IN (SELECT pizza_id FROM pizza_recipes)
UNION ALL
SELECT pizza_id, 'no_name', NULL FROM pizza_recipes WHERE pizza_id NOT IN (SELECT pizza_id FROM pizza_names)
UNION ALL
SELECT DISTINCT pizza_id, 'unknown_topping', t FROM tok
WHERE NOT regexp_full_match(t, '[+-]?[0-9]+') OR TRY_CAST(t AS BIGINT) IS NULL
   OR TRY_CAST(t AS BIGINT) NOT IN (SELECT topping_id FROM pizza_toppings)
UNION ALL
SELECT pizza_id, 'repeated_topping', MIN(replace(t, ' ', '')) FROM tok
WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
GROUP BY pizza_id, TRY_CAST(t AS BIGINT) HAVING COUNT(*) > 1
