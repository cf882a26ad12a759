SELECT DATE '2021-01-01' + CAST(7 * ((CAST(order_time AS DATE) - DATE '2021-01-01') // 7) AS INTEGER) AS week_start,
       COUNT(DISTINCT order_id) AS count_orders
FROM pizza_order_lines
WHERE CAST(order_time AS DATE) >= DATE '2021-01-01'
GROUP BY 1
