-- Expected result of the person_order_history job, over the raw extracts as DuckDB views.
SELECT c.customer_unique_id, count(*) AS orders, min(o.purchase_ts) AS first_purchase_ts,
       max(o.purchase_ts) AS last_purchase_ts,
       CAST(coalesce(sum(l.total_cost), 0) AS DECIMAL(38,6)) AS items_value,
       CAST(coalesce(sum(p.paid), 0) AS DECIMAL(30,2)) AS amount_paid,
       count(DISTINCT c.customer_state) AS states
FROM silver_orders AS o
JOIN silver_customers AS c ON o.customer_id = c.customer_id
LEFT JOIN order_lines AS l ON o.order_id = l.order_id
LEFT JOIN order_payments_sum AS p ON o.order_id = p.order_id
GROUP BY c.customer_unique_id
