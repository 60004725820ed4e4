-- Expected result of the orders_rolling_7_days job, over the raw extracts as DuckDB views.
SELECT day, orders, CAST(orders_7d AS BIGINT) AS orders_7d, orders_7d / 7.0 AS mean_7d
FROM (SELECT d.date_key AS day, coalesce(g.orders, 0) AS orders,
             sum(coalesce(g.orders, 0)) OVER (ORDER BY d.date_key RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS orders_7d
      FROM dim_date AS d
      LEFT JOIN (SELECT CAST(purchase_ts AS DATE) AS day, count(*) AS orders FROM silver_orders GROUP BY 1) AS g
        ON d.date_key = g.day) AS x
