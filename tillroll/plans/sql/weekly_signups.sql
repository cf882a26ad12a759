SELECT DATE '2021-01-01' + CAST(7 * ((registration_date - DATE '2021-01-01') // 7) AS INTEGER) AS week_start,
       COUNT(*) AS count_runners_signed_up
FROM pizza_couriers WHERE registration_date >= DATE '2021-01-01' GROUP BY 1
