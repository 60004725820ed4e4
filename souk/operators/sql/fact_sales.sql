-- Expected result of the fact_sales job, over the raw extracts as DuckDB views.
SELECT * FROM fact_sales
