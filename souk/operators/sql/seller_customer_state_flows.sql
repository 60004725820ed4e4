-- Expected result of the seller_customer_state_flows job, over the raw extracts as DuckDB views.
SELECT s.seller_state, c.customer_state, count(*) AS lines, count(DISTINCT i.order_id) AS orders,
       CAST(sum(i.item_price) AS DECIMAL(20,2)) AS revenue, CAST(sum(i.freight_price) AS DECIMAL(20,2)) AS freight,
       CAST(sum(i.freight_price) AS DOUBLE) / count(*) AS avg_freight
FROM silver_order_items AS i
JOIN silver_orders AS o ON i.order_id = o.order_id
JOIN silver_customers AS c ON o.customer_id = c.customer_id
JOIN silver_sellers AS s ON i.seller_id = s.seller_id
GROUP BY 1, 2
