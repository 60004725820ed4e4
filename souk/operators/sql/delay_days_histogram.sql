-- Expected result of the delay_days_histogram job, over the raw extracts as DuckDB views.
SELECT delay_days, orders, late_orders,
       CASE WHEN (sum(orders) OVER ()) = 0 THEN NULL ELSE CAST(CAST(((20000 * CAST(sum(orders) OVER (ORDER BY delay_days ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS HUGEINT) + CAST(sum(orders) OVER () AS HUGEINT)) // (2 * CAST(sum(orders) OVER () AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS cumulative_pct
FROM (SELECT delay_days, count(*) AS orders, count(*) FILTER (WHERE is_late_int = 1) AS late_orders
      FROM silver_orders WHERE delay_days IS NOT NULL GROUP BY delay_days) AS g
