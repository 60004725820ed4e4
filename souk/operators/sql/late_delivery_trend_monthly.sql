-- Expected result of the late_delivery_trend_monthly job, over the raw extracts as DuckDB views.
SELECT month, orders, delivered, late, CASE WHEN (delivered) = 0 THEN NULL ELSE CAST(CAST(((20000 * CAST(late AS HUGEINT) + CAST(delivered AS HUGEINT)) // (2 * CAST(delivered AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS late_pct,
       avg_delay_days, avg_lead_time_days
FROM (SELECT strftime(purchase_ts, '%Y-%m') AS month, count(*) AS orders,
             count(*) FILTER (WHERE delivered_customer_ts IS NOT NULL) AS delivered,
             count(*) FILTER (WHERE is_late_int = 1) AS late,
             avg(CASE WHEN delivered_customer_ts IS NOT NULL THEN delay_days END) AS avg_delay_days,
             avg(CASE WHEN delivered_customer_ts IS NOT NULL THEN lead_time_days END) AS avg_lead_time_days
      FROM silver_orders GROUP BY 1) AS g
