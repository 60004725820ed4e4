-- Expected result of the timeline_flag_summary job, over the raw extracts as DuckDB views.
SELECT order_status, logistics_quality_flag, count(*) AS order_count,
       count(*) FILTER (WHERE is_late_int = 1) AS late_orders,
       count(*) FILTER (WHERE delivered_customer_ts IS NULL) AS undelivered,
       count(*) FILTER (WHERE purchase_ts <> raw_purchase_ts) AS repaired_times
FROM silver_orders GROUP BY 1, 2
