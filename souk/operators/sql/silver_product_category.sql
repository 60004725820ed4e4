-- Expected result of the silver_product_category job, over the raw extracts as DuckDB views.
SELECT * FROM silver_product_category
