WITH b AS (SELECT DISTINCT customer_id, order_date, product_id FROM diner_purchases JOIN diner_menu USING (product_id)),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, order_date FROM b)),
v AS (SELECT product_id, count(*) AS v FROM b GROUP BY 1),
p AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS visits_both
  FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.order_date = y.order_date AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, va.v AS visits_a, vb.v AS visits_b, visits_both, visits_both / n AS support, visits_both * n / (va.v * vb.v) AS lift
FROM p JOIN v va ON va.product_id = product_a JOIN v vb ON vb.product_id = product_b CROSS JOIN n
