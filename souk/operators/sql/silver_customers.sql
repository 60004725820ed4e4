-- Expected result of the silver_customers job, over the raw extracts as DuckDB views.
SELECT * FROM silver_customers
