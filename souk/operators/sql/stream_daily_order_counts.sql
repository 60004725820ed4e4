-- Expected result of the stream_daily_order_counts job, over the raw extracts as DuckDB views.
SELECT CAST(purchase_ts AS DATE) AS day, count(*) AS orders,
       count(*) FILTER (WHERE is_late_int = 1) AS late,
       count(*) FILTER (WHERE delivered_customer_ts IS NOT NULL) AS delivered
FROM silver_orders GROUP BY 1
