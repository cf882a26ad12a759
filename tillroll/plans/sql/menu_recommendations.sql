WITH b AS (SELECT DISTINCT customer_id, product_id FROM diner_purchases JOIN diner_menu USING (product_id)),
c AS (SELECT product_id, count(*) AS c FROM b GROUP BY 1),
s AS (
  SELECT p, q, n / sqrt(cp.c * cq.c) AS s
  FROM (SELECT x.product_id AS p, y.product_id AS q, count(*) AS n FROM b x JOIN b y USING (customer_id) WHERE x.product_id <> y.product_id GROUP BY 1, 2)
  JOIN c cp ON cp.product_id = p JOIN c cq ON cq.product_id = q),
t AS (
  SELECT b.customer_id, q AS product_id, sum(s) AS score FROM b JOIN diner_members USING (customer_id) JOIN s ON p = b.product_id
  WHERE NOT EXISTS (SELECT 1 FROM b own WHERE own.customer_id = b.customer_id AND own.product_id = q) GROUP BY 1, 2)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 10) DESC, product_id) AS position, product_id, score
FROM t QUALIFY position <= 5
