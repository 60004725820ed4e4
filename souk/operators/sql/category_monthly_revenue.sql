-- Expected result of the category_monthly_revenue job, over the raw extracts as DuckDB views.
SELECT month, product_category, lines, orders, item_revenue, freight,
       CAST(rank() OVER (PARTITION BY month ORDER BY item_revenue DESC) AS INTEGER) AS revenue_rank
FROM (SELECT strftime(o.purchase_ts, '%Y-%m') AS month, p.product_category, count(*) AS lines,
             count(DISTINCT i.order_id) AS orders, CAST(sum(i.item_price) AS DECIMAL(20,2)) AS item_revenue,
             CAST(sum(i.freight_price) AS DECIMAL(20,2)) AS freight
      FROM silver_order_items AS i
      JOIN silver_orders AS o ON i.order_id = o.order_id
      LEFT JOIN silver_products AS p ON i.product_id = p.product_id
      GROUP BY 1, 2) AS g
