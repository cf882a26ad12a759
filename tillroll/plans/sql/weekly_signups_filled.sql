WITH RECURSIVE spine(week_start) AS (
  SELECT DATE '2021-01-01'
  UNION ALL
  SELECT CAST(week_start + INTERVAL 7 DAY AS DATE) FROM spine
  WHERE week_start + INTERVAL 7 DAY <= (SELECT MAX(registration_date) FROM pizza_couriers)),
c AS (
  SELECT DATE '2021-01-01' + CAST(7 * ((registration_date - DATE '2021-01-01') // 7) AS INTEGER) AS week_start,
         COUNT(*) AS n
  FROM pizza_couriers WHERE registration_date >= DATE '2021-01-01' GROUP BY 1)
SELECT s.week_start, COALESCE(c.n, 0) AS count_runners_signed_up
FROM spine s LEFT JOIN c ON s.week_start = c.week_start
