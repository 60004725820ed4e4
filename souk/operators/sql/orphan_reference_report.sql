-- Expected result of the orphan_reference_report job, over the raw extracts as DuckDB views.
SELECT 'raw_order_items' AS child_table, 'order_id' AS child_column, 'raw_orders' AS parent_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, count(DISTINCT order_id) AS orphan_values
FROM raw_order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL) UNION ALL SELECT 'raw_order_payments' AS child_table, 'order_id' AS child_column, 'raw_orders' AS parent_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, count(DISTINCT order_id) AS orphan_values
FROM raw_order_payments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL) UNION ALL SELECT 'raw_order_reviews' AS child_table, 'order_id' AS child_column, 'raw_orders' AS parent_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, count(DISTINCT order_id) AS orphan_values
FROM raw_order_reviews WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL) UNION ALL SELECT 'raw_orders' AS child_table, 'customer_id' AS child_column, 'raw_customers' AS parent_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, count(DISTINCT customer_id) AS orphan_values
FROM raw_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL) UNION ALL SELECT 'raw_order_items' AS child_table, 'product_id' AS child_column, 'raw_products' AS parent_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, count(DISTINCT product_id) AS orphan_values
FROM raw_order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL) UNION ALL SELECT 'raw_order_items' AS child_table, 'seller_id' AS child_column, 'raw_sellers' AS parent_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, count(DISTINCT seller_id) AS orphan_values
FROM raw_order_items WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM raw_sellers WHERE seller_id IS NOT NULL)
