-- Expected result of the bronze_sellers job, over the raw extracts as DuckDB views.
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state, TIMESTAMP '2024-07-01 00:00:00' AS ingestion_timestamp FROM raw_sellers
