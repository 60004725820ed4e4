-- Expected result of the basket_category_pairs job, over the raw extracts as DuckDB views.
WITH oc AS (
  SELECT DISTINCT i.order_id, p.product_category AS category
  FROM silver_order_items AS i
  JOIN silver_products AS p ON i.product_id = p.product_id
  WHERE p.product_category IS NOT NULL AND i.order_id IN (SELECT order_id FROM silver_orders)
), n AS (SELECT count(DISTINCT order_id) AS big_n FROM oc),
nc AS (SELECT category, count(*) AS n_cat FROM oc GROUP BY category)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders,
       100.0 * count(*) / any_value(n.big_n) AS support_pct,
       CAST(count(*) AS DOUBLE) * any_value(n.big_n) / (any_value(na.n_cat) * any_value(nb.n_cat)) AS lift
FROM oc AS a JOIN oc AS b ON a.order_id = b.order_id AND a.category < b.category
JOIN nc AS na ON na.category = a.category
JOIN nc AS nb ON nb.category = b.category
CROSS JOIN n
GROUP BY a.category, b.category
