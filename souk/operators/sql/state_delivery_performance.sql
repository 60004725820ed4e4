-- Expected result of the state_delivery_performance job, over the raw extracts as DuckDB views.
SELECT c.customer_state, count(*) AS orders,
       count(*) FILTER (WHERE o.delivered_customer_ts IS NOT NULL) AS delivered,
       count(*) FILTER (WHERE o.is_late_int = 1) AS late,
       avg(CASE WHEN o.delivered_customer_ts IS NOT NULL THEN o.delay_days END) AS avg_delay_days,
       CAST(quantile_disc(CASE WHEN o.delivered_customer_ts IS NOT NULL THEN o.lead_time_days END, 0.5) AS INTEGER) AS median_lead_time_days
FROM silver_orders AS o LEFT JOIN silver_customers AS c ON o.customer_id = c.customer_id
GROUP BY c.customer_state
