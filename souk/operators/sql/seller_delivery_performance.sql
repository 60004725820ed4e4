-- Expected result of the seller_delivery_performance job, over the raw extracts as DuckDB views.
SELECT seller_id, count(*) AS orders, CAST(sum(n_lines) AS BIGINT) AS lines,
       count(*) FILTER (WHERE delivered_customer_ts IS NOT NULL) AS delivered_orders,
       count(*) FILTER (WHERE is_late_int = 1) AS late_orders,
       CASE WHEN (count(*) FILTER (WHERE delivered_customer_ts IS NOT NULL)) = 0 THEN NULL ELSE CAST(CAST(((20000 * CAST(count(*) FILTER (WHERE is_late_int = 1) AS HUGEINT) + CAST(count(*) FILTER (WHERE delivered_customer_ts IS NOT NULL) AS HUGEINT)) // (2 * CAST(count(*) FILTER (WHERE delivered_customer_ts IS NOT NULL) AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS late_pct,
       avg(CASE WHEN delivered_customer_ts IS NOT NULL THEN lead_time_days END) AS avg_lead_time_days
FROM (SELECT i.seller_id, i.order_id, count(*) AS n_lines, any_value(o.delivered_customer_ts) AS delivered_customer_ts,
             any_value(o.is_late_int) AS is_late_int, any_value(o.lead_time_days) AS lead_time_days
      FROM silver_order_items AS i JOIN silver_orders AS o ON i.order_id = o.order_id
      GROUP BY i.seller_id, i.order_id) AS pairs
GROUP BY seller_id
