-- Expected result of the mv_payment_installment_agg job, over the raw extracts as DuckDB views.
SELECT installments, order_count,
       CAST(CAST((2 * CAST((total_order_value) * 100 AS HUGEINT) + n_rows) // (2 * n_rows) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS avg_order_value,
       CAST(total_order_value AS DECIMAL(20,2)) AS total_order_value,
       CASE WHEN (sum(order_count) OVER ()) = 0 THEN NULL ELSE CAST(CAST(((20000 * CAST(order_count AS HUGEINT) + CAST(sum(order_count) OVER () AS HUGEINT)) // (2 * CAST(sum(order_count) OVER () AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS pct_of_total_volume
FROM (SELECT installments, count(DISTINCT order_id) AS order_count, sum(payment_value) AS total_order_value,
             count(payment_value) AS n_rows
      FROM silver_order_payments
      WHERE order_id IN (SELECT order_id FROM silver_orders)
      GROUP BY installments) AS g
ORDER BY pct_of_total_volume DESC NULLS FIRST
