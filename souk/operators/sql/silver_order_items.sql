-- Expected result of the silver_order_items job, over the raw extracts as DuckDB views.
SELECT * FROM silver_order_items
