-- Expected result of the bronze_product_category job, over the raw extracts as DuckDB views.
SELECT product_category_name, product_category_name_english, TIMESTAMP '2024-07-01 00:00:00' AS ingestion_timestamp FROM raw_category_names
