-- Expected result of the top_products_by_revenue job, over the raw extracts as DuckDB views.
SELECT r.product_id, p.product_category, r.revenue, r.lines, r.orders, r.rank
FROM (SELECT product_id, revenue, lines, orders, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank
      FROM (SELECT product_id, CAST(sum(item_price) AS DECIMAL(20,2)) AS revenue, count(*) AS lines,
                   count(DISTINCT order_id) AS orders
            FROM silver_order_items WHERE order_id IN (SELECT order_id FROM silver_orders)
            GROUP BY product_id) AS g) AS r
LEFT JOIN silver_products AS p ON r.product_id = p.product_id
WHERE r.rank <= 20
