-- Expected result of the primary_key_check job, over the raw extracts as DuckDB views.
SELECT table_name, key_value, count(*) AS occurrences FROM (
  SELECT 'orders' AS table_name, order_id AS key_value FROM silver_orders
  UNION ALL SELECT 'customers', customer_id FROM silver_customers
  UNION ALL SELECT 'products', product_id FROM silver_products
  UNION ALL SELECT 'sellers', seller_id FROM silver_sellers
  UNION ALL SELECT 'dim_customer', customer_id FROM (SELECT DISTINCT customer_id, customer_city, customer_state, customer_zip FROM silver_customers) AS d
  UNION ALL SELECT 'dim_seller', seller_id FROM (SELECT DISTINCT seller_id, seller_city, seller_state, seller_zip FROM silver_sellers) AS d
  UNION ALL SELECT 'dim_product', product_id FROM (SELECT DISTINCT product_id, product_category, product_name_length, product_description_length, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm, volume_cm3 FROM silver_products) AS d
  UNION ALL SELECT 'dim_date', strftime(date_key, '%Y-%m-%d') FROM dim_date
  UNION ALL SELECT 'fact_order_items', order_id || '|' || CAST(item_seq AS VARCHAR) FROM silver_order_items
) AS k
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
