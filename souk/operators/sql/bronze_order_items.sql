-- Expected result of the bronze_order_items job, over the raw extracts as DuckDB views.
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, TIMESTAMP '2024-07-01 00:00:00' AS ingestion_timestamp FROM raw_order_items
