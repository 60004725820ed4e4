-- Expected result of the customer_cohort_retention job, over the raw extracts as DuckDB views.
SELECT strftime(f.cohort, '%Y-%m') AS cohort,
       CAST(date_diff('month', f.cohort, pm.m) AS INTEGER) AS months_after,
       sz.cohort_size, count(*) AS active,
       CASE WHEN (sz.cohort_size) = 0 THEN NULL ELSE CAST(CAST(((20000 * CAST(count(*) AS HUGEINT) + CAST(sz.cohort_size AS HUGEINT)) // (2 * CAST(sz.cohort_size AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS retention_pct
FROM (SELECT DISTINCT c.customer_unique_id, date_trunc('month', o.purchase_ts) AS m
      FROM silver_orders AS o JOIN silver_customers AS c ON o.customer_id = c.customer_id) AS pm
JOIN (SELECT c.customer_unique_id, min(date_trunc('month', o.purchase_ts)) AS cohort
      FROM silver_orders AS o JOIN silver_customers AS c ON o.customer_id = c.customer_id GROUP BY 1) AS f
  ON pm.customer_unique_id = f.customer_unique_id
JOIN (SELECT cohort, count(*) AS cohort_size
      FROM (SELECT c.customer_unique_id, min(date_trunc('month', o.purchase_ts)) AS cohort
            FROM silver_orders AS o JOIN silver_customers AS c ON o.customer_id = c.customer_id GROUP BY 1) AS x
      GROUP BY cohort) AS sz ON f.cohort = sz.cohort
GROUP BY f.cohort, pm.m, sz.cohort_size
