-- Expected result of the payment_reconciliation job, over the raw extracts as DuckDB views.
SELECT order_id, order_status, CAST(coalesce(total_cost, 0) AS DECIMAL(29,6)) AS total_cost,
       total_amount_paid,
       CAST(total_amount_paid - coalesce(total_cost, 0) AS DECIMAL(30,6)) AS difference
FROM fact_sales WHERE total_amount_paid <> coalesce(total_cost, 0)
