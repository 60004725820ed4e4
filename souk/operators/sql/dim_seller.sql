-- Expected result of the dim_seller job, over the raw extracts as DuckDB views.
SELECT DISTINCT seller_id, seller_city, seller_state, seller_zip FROM silver_sellers
