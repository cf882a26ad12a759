WITH known AS (SELECT list(topping_id) AS ids FROM pizza_toppings),
s AS (
  SELECT pizza_id, customer_id,
    list_sort(list_distinct(list_filter(list_transform(string_split(coalesce(exclusions, ''), ','), lambda x: TRY_CAST(trim(x) AS BIGINT)), lambda i: list_contains(ids, i)))) AS r,
    list_sort(list_distinct(list_filter(list_transform(string_split(coalesce(extras, ''), ','), lambda x: TRY_CAST(trim(x) AS BIGINT)), lambda i: list_contains(ids, i)))) AS a
  FROM pizza_order_lines CROSS JOIN known)
SELECT pizza_id, array_to_string(r, ', ') AS removed, array_to_string(a, ', ') AS added, count(*) AS pizzas, count(DISTINCT customer_id) AS customers
FROM s WHERE len(r) + len(a) > 0 GROUP BY 1, 2, 3
