-- Expected result of the payment_type_mix_monthly job, over the raw extracts as DuckDB views.
SELECT month, payment_type, payments, orders, value,
       CASE WHEN (CAST((sum(value) OVER (PARTITION BY month)) * 100 AS HUGEINT)) = 0 THEN NULL ELSE CAST(CAST(((20000 * CAST(CAST((value) * 100 AS HUGEINT) AS HUGEINT) + CAST(CAST((sum(value) OVER (PARTITION BY month)) * 100 AS HUGEINT) AS HUGEINT)) // (2 * CAST(CAST((sum(value) OVER (PARTITION BY month)) * 100 AS HUGEINT) AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS value_share_pct
FROM (SELECT strftime(o.purchase_ts, '%Y-%m') AS month, p.payment_type, count(*) AS payments,
             count(DISTINCT p.order_id) AS orders, CAST(sum(p.payment_value) AS DECIMAL(20,2)) AS value
      FROM silver_order_payments AS p JOIN silver_orders AS o ON p.order_id = o.order_id
      GROUP BY 1, 2) AS g
