-- Expected result of the fact_order_items job, over the raw extracts as DuckDB views.
SELECT i.order_id, i.item_seq, o.customer_id, i.product_id, i.seller_id,
       CAST(o.purchase_ts AS DATE) AS purchase_date_key, i.item_price, i.freight_price, i.total_item_value, o.order_status
FROM silver_order_items AS i LEFT JOIN silver_orders AS o ON i.order_id = o.order_id
