-- Expected result of the order_status_by_month job, over the raw extracts as DuckDB views.
SELECT month, order_status, orders,
       CASE WHEN (sum(orders) OVER (PARTITION BY month)) = 0 THEN NULL ELSE CAST(CAST(((20000 * CAST(orders AS HUGEINT) + CAST(sum(orders) OVER (PARTITION BY month) AS HUGEINT)) // (2 * CAST(sum(orders) OVER (PARTITION BY month) AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS share_pct
FROM (SELECT strftime(purchase_ts, '%Y-%m') AS month, order_status, count(*) AS orders
      FROM silver_orders GROUP BY 1, 2) AS g
