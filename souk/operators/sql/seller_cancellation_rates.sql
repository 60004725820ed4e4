-- Expected result of the seller_cancellation_rates job, over the raw extracts as DuckDB views.
SELECT seller_id, orders, canceled_orders, unavailable_orders,
       CAST(CAST(((20000 * CAST(canceled_orders + unavailable_orders AS HUGEINT) + orders) // (2 * CAST(orders AS HUGEINT))) AS DECIMAL(38,0))
            * 0.01 AS DECIMAL(5,2)) AS lost_pct
FROM (SELECT p.seller_id, count(*) AS orders,
             count(*) FILTER (WHERE lower(trim(o.order_status)) = 'canceled') AS canceled_orders,
             count(*) FILTER (WHERE lower(trim(o.order_status)) = 'unavailable') AS unavailable_orders
      FROM (SELECT DISTINCT order_id, seller_id FROM silver_order_items) AS p
      JOIN silver_orders AS o ON p.order_id = o.order_id
      GROUP BY p.seller_id) AS g
