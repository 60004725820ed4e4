-- Expected result of the foreign_key_check job, over the raw extracts as DuckDB views.
WITH fact_lines AS (
  SELECT o.customer_id, i.product_id, i.seller_id, CAST(o.purchase_ts AS DATE) AS purchase_date
  FROM silver_order_items AS i LEFT JOIN silver_orders AS o ON i.order_id = o.order_id
), refs AS (
  SELECT 'fact_sales' AS fact_table, 'customer_id' AS fact_column, customer_id AS v,
         customer_id NOT IN (SELECT customer_id FROM silver_customers WHERE customer_id IS NOT NULL) AS missing
  FROM fact_sales WHERE customer_id IS NOT NULL
  UNION ALL
  SELECT 'fact_sales', 'purchase_date_key', strftime(purchase_date_key, '%Y-%m-%d'),
         purchase_date_key NOT IN (SELECT date_key FROM dim_date)
  FROM fact_sales WHERE purchase_date_key IS NOT NULL
  UNION ALL
  SELECT f.fact_table, c.fact_column, c.v, c.missing
  FROM (VALUES ('fact_logistics', 'purchase_date'), ('fact_order_items', 'purchase_date_key')) AS f(fact_table, date_column),
       LATERAL (
         SELECT 'customer_id' AS fact_column, customer_id AS v,
                customer_id NOT IN (SELECT customer_id FROM silver_customers WHERE customer_id IS NOT NULL) AS missing
         FROM fact_lines WHERE customer_id IS NOT NULL
         UNION ALL
         SELECT 'product_id', product_id,
                product_id NOT IN (SELECT product_id FROM silver_products WHERE product_id IS NOT NULL)
         FROM fact_lines WHERE product_id IS NOT NULL
         UNION ALL
         SELECT 'seller_id', seller_id,
                seller_id NOT IN (SELECT seller_id FROM silver_sellers WHERE seller_id IS NOT NULL)
         FROM fact_lines WHERE seller_id IS NOT NULL
         UNION ALL
         SELECT f.date_column, strftime(purchase_date, '%Y-%m-%d'), purchase_date NOT IN (SELECT date_key FROM dim_date)
         FROM fact_lines WHERE purchase_date IS NOT NULL
       ) AS c
)
SELECT fact_table, fact_column, v AS missing_value, count(*) AS orphan_rows
FROM refs WHERE missing
GROUP BY fact_table, fact_column, v
