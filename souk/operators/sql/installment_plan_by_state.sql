-- Expected result of the installment_plan_by_state job, over the raw extracts as DuckDB views.
SELECT customer_state, installments, orders, value,
       CAST(CAST(((2 * CAST(value * 100 AS HUGEINT) + orders) // (2 * orders)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS avg_order_value,
       CASE WHEN (CAST((sum(value) OVER (PARTITION BY customer_state)) * 100 AS HUGEINT)) = 0 THEN NULL ELSE CAST(CAST(((20000 * CAST(CAST((value) * 100 AS HUGEINT) AS HUGEINT) + CAST(CAST((sum(value) OVER (PARTITION BY customer_state)) * 100 AS HUGEINT) AS HUGEINT)) // (2 * CAST(CAST((sum(value) OVER (PARTITION BY customer_state)) * 100 AS HUGEINT) AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS value_share_pct
FROM (SELECT c.customer_state, p.installments, count(*) AS orders, CAST(sum(p.value) AS DECIMAL(20,2)) AS value
      FROM (SELECT order_id, installments, sum(payment_value) AS value
            FROM silver_order_payments WHERE order_id IN (SELECT order_id FROM silver_orders)
            GROUP BY order_id, installments) AS p
      JOIN silver_orders AS o ON p.order_id = o.order_id
      LEFT JOIN silver_customers AS c ON o.customer_id = c.customer_id
      GROUP BY 1, 2) AS g
