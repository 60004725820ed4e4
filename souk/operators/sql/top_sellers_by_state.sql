-- Expected result of the top_sellers_by_state job, over the raw extracts as DuckDB views.
SELECT seller_state, seller_id, revenue, lines, orders, rank
FROM (SELECT s.seller_state, g.seller_id, g.revenue, g.lines, g.orders,
             CAST(rank() OVER (PARTITION BY s.seller_state ORDER BY g.revenue DESC) AS INTEGER) AS rank
      FROM (SELECT seller_id, CAST(sum(item_price) AS DECIMAL(20,2)) AS revenue, count(*) AS lines,
                   count(DISTINCT order_id) AS orders
            FROM silver_order_items WHERE order_id IN (SELECT order_id FROM silver_orders)
            GROUP BY seller_id) AS g
      JOIN silver_sellers AS s ON g.seller_id = s.seller_id) AS r
WHERE rank <= 10
