-- Expected result of the silver_order_payments job, over the raw extracts as DuckDB views.
SELECT * FROM silver_order_payments
