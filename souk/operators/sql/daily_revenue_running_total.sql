-- Expected result of the daily_revenue_running_total job, over the raw extracts as DuckDB views.
SELECT d.date_key AS day, coalesce(g.orders, 0) AS orders,
       CAST(coalesce(g.items_value, 0) AS DECIMAL(38,6)) AS items_value,
       CAST(sum(coalesce(g.items_value, 0)) OVER (ORDER BY d.date_key ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,6)) AS running_items_value
FROM dim_date AS d
LEFT JOIN (SELECT CAST(o.purchase_ts AS DATE) AS day, count(*) AS orders, sum(l.total_cost) AS items_value
           FROM silver_orders AS o LEFT JOIN order_lines AS l ON o.order_id = l.order_id GROUP BY 1) AS g
  ON d.date_key = g.day
