-- Expected result of the silver_order_reviews job, over the raw extracts as DuckDB views.
SELECT * FROM silver_order_reviews
