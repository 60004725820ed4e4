-- Products bought by the same persons, over the raw extracts as DuckDB views.
WITH bought AS (
  SELECT DISTINCT c.customer_unique_id AS person, i.product_id
  FROM silver_order_items AS i
  JOIN silver_orders AS o ON i.order_id = o.order_id
  JOIN silver_customers AS c ON o.customer_id = c.customer_id
), pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS common_persons
  FROM bought AS a JOIN bought AS b ON a.person = b.person AND a.product_id <> b.product_id
  GROUP BY ALL
), sizes AS (
  SELECT product_id, count(*) AS n FROM bought GROUP BY product_id
), compared AS (
  SELECT p.*, p.common_persons / (s.n + t.n - p.common_persons) AS similarity
  FROM pairs AS p JOIN sizes AS s ON p.product_id = s.product_id JOIN sizes AS t ON p.other_product_id = t.product_id
)
SELECT product_id, CAST(place AS INTEGER) AS rank, other_product_id, common_persons, similarity
FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY common_persons DESC, similarity DESC, other_product_id) AS place
  FROM compared
) AS ranked
WHERE place <= 10
