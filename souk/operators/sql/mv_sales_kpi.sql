-- Expected result of the mv_sales_kpi job, over the raw extracts as DuckDB views.
SELECT o.order_id, o.customer_id, coalesce(l.categories, 'N/A') AS product_category,
       c.customer_city, c.customer_state, o.purchase_ts,
       CAST(coalesce(l.max_seq, 0) AS INTEGER) AS total_items,
       CAST(coalesce(l.value, 0) AS DECIMAL(29,6)) AS total_item_value,
       CAST(coalesce(p.paid, 0) AS DECIMAL(20,2)) AS total_amount_paid
FROM silver_orders AS o
LEFT JOIN (SELECT i.order_id, string_agg(DISTINCT p.product_category, ', ' ORDER BY p.product_category) AS categories,
                  max(i.item_seq) AS max_seq, sum(i.total_item_value) AS value
           FROM silver_order_items AS i LEFT JOIN silver_products AS p ON i.product_id = p.product_id
           GROUP BY i.order_id) AS l ON o.order_id = l.order_id
LEFT JOIN order_payments_sum AS p ON o.order_id = p.order_id
LEFT JOIN silver_customers AS c ON o.customer_id = c.customer_id
ORDER BY o.purchase_ts DESC NULLS FIRST
