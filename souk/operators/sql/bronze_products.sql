-- Expected result of the bronze_products job, over the raw extracts as DuckDB views.
SELECT product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm, TIMESTAMP '2024-07-01 00:00:00' AS ingestion_timestamp FROM raw_products
