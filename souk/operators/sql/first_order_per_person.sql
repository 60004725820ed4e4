-- Expected result of the first_order_per_person job, over the raw extracts as DuckDB views.
SELECT f.customer_unique_id, f.order_id, f.purchase_ts, f.order_status,
       CAST(l.total_cost AS DECIMAL(29,6)) AS items_value, f.orders_total
FROM (SELECT c.customer_unique_id, o.order_id, o.purchase_ts, o.order_status,
             count(*) OVER (PARTITION BY c.customer_unique_id) AS orders_total,
             row_number() OVER (PARTITION BY c.customer_unique_id ORDER BY o.purchase_ts, o.order_id) AS rn
      FROM silver_orders AS o JOIN silver_customers AS c ON o.customer_id = c.customer_id) AS f
LEFT JOIN order_lines AS l ON f.order_id = l.order_id
WHERE f.rn = 1
