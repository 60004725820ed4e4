-- Expected result of the silver_orders job, over the raw extracts as DuckDB views.
SELECT order_id, customer_id, order_status, purchase_ts, delivered_carrier_ts, logistics_quality_flag,
       approval_ts, delivered_customer_ts, estimated_ts, seller_to_carrier_lead_time, delay_days,
       lead_time_days, is_late_int, silver_ingestion_ts
FROM silver_orders
