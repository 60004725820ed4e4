-- Sales by period, category and state with all subtotals, over the raw extracts as DuckDB views.
SELECT period, all_categories, product_category, all_states, customer_state,
       count(*) AS lines, count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS persons,
       CAST(sum(item_price) AS DECIMAL(20,2)) AS item_revenue, CAST(sum(freight_price) AS DECIMAL(20,2)) AS freight
FROM (
  SELECT i.order_id, i.item_price, i.freight_price, c.customer_unique_id,
         unnest(['all', strftime(o.purchase_ts, '%Y'), strftime(o.purchase_ts, '%Y-%m')]) AS period,
         a.yes AS all_categories, CASE WHEN a.yes THEN NULL ELSE p.product_category END AS product_category,
         b.yes AS all_states, CASE WHEN b.yes THEN NULL ELSE c.customer_state END AS customer_state
  FROM silver_order_items AS i
  JOIN silver_orders AS o ON i.order_id = o.order_id
  LEFT JOIN silver_customers AS c ON o.customer_id = c.customer_id
  LEFT JOIN silver_products AS p ON i.product_id = p.product_id
  CROSS JOIN (VALUES (true), (false)) AS a(yes)
  CROSS JOIN (VALUES (true), (false)) AS b(yes)
) AS lines
GROUP BY ALL
