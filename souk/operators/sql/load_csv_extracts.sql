-- Text of every column, counted in the source tables themselves.
WITH extracts AS (
  FROM (SELECT 'orders' AS table_name, to_json(r) AS fields FROM raw_orders r)
  UNION ALL (SELECT 'products', to_json(r) FROM raw_products r)
  UNION ALL (SELECT 'customers', to_json(r) FROM raw_customers r)
  UNION ALL (SELECT 'order_items', to_json(r) FROM raw_order_items r)
  UNION ALL (SELECT 'order_payment', to_json(r) FROM raw_order_payments r)
  UNION ALL (SELECT 'sellers', to_json(r) FROM raw_sellers r)
  UNION ALL (SELECT 'product_category', to_json(r) FROM raw_category_names r)
  UNION ALL (SELECT 'order_reviews', to_json(r) FROM raw_order_reviews r)
  UNION ALL (SELECT 'geolocation', to_json(r) FROM raw_geolocation r)
), cells AS (
  SELECT table_name, unnest(json_keys(fields)) AS column_name, fields FROM extracts
), texts AS (
  SELECT table_name, column_name, fields ->> column_name AS value FROM cells
)
SELECT table_name, column_name, count(*) AS row_count,
  count(*) FILTER (value IS NULL) AS null_count, count(*) FILTER (value = '') AS empty_count,
  CAST(coalesce(sum(length(value)), 0) AS BIGINT) AS characters,
  CAST(coalesce(sum(strlen(value)), 0) AS BIGINT) AS utf8_bytes
FROM texts
GROUP BY ALL
