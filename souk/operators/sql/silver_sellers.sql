-- Expected result of the silver_sellers job, over the raw extracts as DuckDB views.
SELECT * FROM silver_sellers
