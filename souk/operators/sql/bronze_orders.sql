-- Expected result of the bronze_orders job, over the raw extracts as DuckDB views.
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, TIMESTAMP '2024-07-01 00:00:00' AS ingestion_timestamp FROM raw_orders
