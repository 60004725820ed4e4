-- Expected result of the bronze_customers job, over the raw extracts as DuckDB views.
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, TIMESTAMP '2024-07-01 00:00:00' AS ingestion_timestamp FROM raw_customers
