WITH active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_time) AS DATE) AS month FROM pizza_order_lines),
first AS (SELECT customer_id, MIN(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM first GROUP BY cohort_month),
per AS (
  SELECT f.cohort_month,
         CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS months_since_first,
         COUNT(*) AS customers
  FROM active a JOIN first f ON a.customer_id = f.customer_id GROUP BY 1, 2)
SELECT p.cohort_month, p.months_since_first, p.customers, s.cohort_size,
       ((2 * p.customers * 100 * 100 + s.cohort_size) // (2 * s.cohort_size)) / 100.0 AS retention_pct
FROM per p JOIN sizes s ON p.cohort_month = s.cohort_month
