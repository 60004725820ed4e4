-- Expected result of the monthly_sales_by_state job, over the raw extracts as DuckDB views.
SELECT strftime(o.purchase_ts, '%Y-%m') AS month, c.customer_state,
       count(*) AS orders,
       CAST(sum(coalesce(l.total_cost, 0)) AS DECIMAL(38,6)) AS items_value,
       CAST(sum(coalesce(p.paid, 0)) AS DECIMAL(30,2)) AS amount_paid
FROM silver_orders AS o
LEFT JOIN order_lines AS l ON o.order_id = l.order_id
LEFT JOIN order_payments_sum AS p ON o.order_id = p.order_id
LEFT JOIN silver_customers AS c ON o.customer_id = c.customer_id
GROUP BY 1, 2
