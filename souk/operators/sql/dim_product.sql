-- Expected result of the dim_product job, over the raw extracts as DuckDB views.
SELECT DISTINCT product_id, product_category, product_name_length, product_description_length,
       product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm, volume_cm3
FROM silver_products
