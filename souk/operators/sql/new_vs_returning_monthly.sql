-- Expected result of the new_vs_returning_monthly job, over the raw extracts as DuckDB views.
SELECT m.month, m.orders, a.active_persons, a.new_persons,
       a.active_persons - a.new_persons AS returning_persons,
       CASE WHEN (a.active_persons) = 0 THEN NULL ELSE CAST(CAST(((20000 * CAST(a.active_persons - a.new_persons AS HUGEINT) + CAST(a.active_persons AS HUGEINT)) // (2 * CAST(a.active_persons AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS repeat_share_pct
FROM (SELECT strftime(o.purchase_ts, '%Y-%m') AS month, count(*) AS orders
      FROM silver_orders AS o JOIN silver_customers AS c ON o.customer_id = c.customer_id GROUP BY 1) AS m
JOIN (SELECT pm.month, count(*) AS active_persons, count(*) FILTER (WHERE pm.month = f.first_month) AS new_persons
      FROM (SELECT DISTINCT c.customer_unique_id, strftime(o.purchase_ts, '%Y-%m') AS month
            FROM silver_orders AS o JOIN silver_customers AS c ON o.customer_id = c.customer_id) AS pm
      JOIN (SELECT c.customer_unique_id, min(strftime(o.purchase_ts, '%Y-%m')) AS first_month
            FROM silver_orders AS o JOIN silver_customers AS c ON o.customer_id = c.customer_id
            GROUP BY 1) AS f ON pm.customer_unique_id = f.customer_unique_id
      GROUP BY pm.month) AS a ON m.month = a.month
