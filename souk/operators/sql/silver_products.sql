-- Expected result of the silver_products job, over the raw extracts as DuckDB views.
SELECT * FROM silver_products
