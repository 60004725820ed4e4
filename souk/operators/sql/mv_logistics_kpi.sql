-- Expected result of the mv_logistics_kpi job, over the raw extracts as DuckDB views.
SELECT o.order_id, o.customer_id, o.order_status, c.customer_city, c.customer_state, c.customer_zip,
       c.customer_city || ', ' || c.customer_state || ', ' || c.customer_zip AS powerbi_cust_map_address,
       o.purchase_ts AS purchase_date, o.delivered_carrier_ts AS seller_to_carrier_date,
       o.approval_ts AS purchase_approval_date, o.estimated_ts AS estimated_delivery_date,
       o.delivered_customer_ts AS delivered_date,
       CAST(date_sub('day', o.purchase_ts, o.delivered_carrier_ts) AS INTEGER) AS purchase_to_carrier_days,
       o.seller_to_carrier_lead_time, o.lead_time_days, o.delay_days, o.is_late_int,
       CAST(l.volume_cm3 AS DECIMAL(38,6)) AS volume_cm3,
       CAST(l.total_item_price AS DECIMAL(20,2)) AS total_item_price,
       CAST(l.total_freight AS DECIMAL(20,2)) AS total_freight,
       CAST(l.total_cost AS DECIMAL(29,6)) AS total_cost,
       CASE WHEN (l.total_item_price) = 0 THEN NULL ELSE CAST(CAST(((20000 * CAST((l.total_freight) * 100 AS HUGEINT) + CAST((l.total_item_price) * 100 AS HUGEINT)) // (2 * CAST((l.total_item_price) * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(25,4)) END AS freight_ratio
FROM silver_orders AS o
LEFT JOIN (SELECT i.order_id, sum(p.volume_cm3) AS volume_cm3, sum(i.item_price) AS total_item_price,
                  sum(i.freight_price) AS total_freight, sum(i.total_item_value) AS total_cost
           FROM silver_order_items AS i LEFT JOIN silver_products AS p ON i.product_id = p.product_id
           GROUP BY i.order_id) AS l ON o.order_id = l.order_id
LEFT JOIN silver_customers AS c ON o.customer_id = c.customer_id
