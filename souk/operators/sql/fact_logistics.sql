-- Expected result of the fact_logistics job, over the raw extracts as DuckDB views.
SELECT i.order_id, o.customer_id, i.seller_id, i.product_id,
       CAST(o.purchase_ts AS DATE) AS purchase_date, CAST(o.delivered_customer_ts AS DATE) AS delivered_date,
       CAST(o.estimated_ts AS DATE) AS estimated_delivery_date, CAST(o.delivered_carrier_ts AS DATE) AS delivered_carrier_date,
       CAST(o.approval_ts AS DATE) AS approval_date, o.order_status, o.seller_to_carrier_lead_time, o.lead_time_days,
       o.delay_days, o.is_late_int, p.volume_cm3, i.item_price, i.freight_price, i.total_item_value AS total_cost,
       CASE WHEN (i.item_price) = 0 THEN NULL ELSE CAST(CAST(((20000 * CAST((i.freight_price) * 100 AS HUGEINT) + CAST((i.item_price) * 100 AS HUGEINT)) // (2 * CAST((i.item_price) * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(15,4)) END AS freight_ratio
FROM silver_order_items AS i
LEFT JOIN silver_orders AS o ON i.order_id = o.order_id
LEFT JOIN silver_products AS p ON i.product_id = p.product_id
