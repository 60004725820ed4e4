-- Expected result of the invalid_value_report job, over the raw extracts as DuckDB views.
SELECT table_name, column_name, v AS bad_value, count(*) AS row_count
FROM (
  SELECT 'raw_orders' AS table_name, 'order_purchase_timestamp' AS column_name, order_purchase_timestamp AS v, 'datetime' AS kind FROM raw_orders WHERE order_purchase_timestamp IS NOT NULL
  UNION ALL SELECT 'raw_orders' AS table_name, 'order_approved_at' AS column_name, order_approved_at AS v, 'datetime' AS kind FROM raw_orders WHERE order_approved_at IS NOT NULL
  UNION ALL SELECT 'raw_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, order_delivered_carrier_date AS v, 'datetime' AS kind FROM raw_orders WHERE order_delivered_carrier_date IS NOT NULL
  UNION ALL SELECT 'raw_orders' AS table_name, 'order_delivered_customer_date' AS column_name, order_delivered_customer_date AS v, 'datetime' AS kind FROM raw_orders WHERE order_delivered_customer_date IS NOT NULL
  UNION ALL SELECT 'raw_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, order_estimated_delivery_date AS v, 'datetime' AS kind FROM raw_orders WHERE order_estimated_delivery_date IS NOT NULL
  UNION ALL SELECT 'raw_order_items' AS table_name, 'order_item_id' AS column_name, order_item_id AS v, 'integer' AS kind FROM raw_order_items WHERE order_item_id IS NOT NULL
  UNION ALL SELECT 'raw_order_items' AS table_name, 'price' AS column_name, price AS v, 'money' AS kind FROM raw_order_items WHERE price IS NOT NULL
  UNION ALL SELECT 'raw_order_items' AS table_name, 'freight_value' AS column_name, freight_value AS v, 'money' AS kind FROM raw_order_items WHERE freight_value IS NOT NULL
  UNION ALL SELECT 'raw_order_payments' AS table_name, 'payment_sequential' AS column_name, payment_sequential AS v, 'integer' AS kind FROM raw_order_payments WHERE payment_sequential IS NOT NULL
  UNION ALL SELECT 'raw_order_payments' AS table_name, 'payment_installments' AS column_name, payment_installments AS v, 'integer' AS kind FROM raw_order_payments WHERE payment_installments IS NOT NULL
  UNION ALL SELECT 'raw_order_payments' AS table_name, 'payment_value' AS column_name, payment_value AS v, 'money' AS kind FROM raw_order_payments WHERE payment_value IS NOT NULL
  UNION ALL SELECT 'raw_products' AS table_name, 'product_name_lenght' AS column_name, product_name_lenght AS v, 'integer' AS kind FROM raw_products WHERE product_name_lenght IS NOT NULL
  UNION ALL SELECT 'raw_products' AS table_name, 'product_description_lenght' AS column_name, product_description_lenght AS v, 'integer' AS kind FROM raw_products WHERE product_description_lenght IS NOT NULL
  UNION ALL SELECT 'raw_products' AS table_name, 'product_photos_qty' AS column_name, product_photos_qty AS v, 'integer' AS kind FROM raw_products WHERE product_photos_qty IS NOT NULL
  UNION ALL SELECT 'raw_products' AS table_name, 'product_weight_g' AS column_name, product_weight_g AS v, 'money' AS kind FROM raw_products WHERE product_weight_g IS NOT NULL
  UNION ALL SELECT 'raw_products' AS table_name, 'product_length_cm' AS column_name, product_length_cm AS v, 'money' AS kind FROM raw_products WHERE product_length_cm IS NOT NULL
  UNION ALL SELECT 'raw_products' AS table_name, 'product_height_cm' AS column_name, product_height_cm AS v, 'money' AS kind FROM raw_products WHERE product_height_cm IS NOT NULL
  UNION ALL SELECT 'raw_products' AS table_name, 'product_width_cm' AS column_name, product_width_cm AS v, 'money' AS kind FROM raw_products WHERE product_width_cm IS NOT NULL
  UNION ALL SELECT 'raw_order_reviews' AS table_name, 'review_score' AS column_name, review_score AS v, 'integer' AS kind FROM raw_order_reviews WHERE review_score IS NOT NULL
  UNION ALL SELECT 'raw_order_reviews' AS table_name, 'review_creation_date' AS column_name, review_creation_date AS v, 'datetime' AS kind FROM raw_order_reviews WHERE review_creation_date IS NOT NULL
  UNION ALL SELECT 'raw_order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, review_answer_timestamp AS v, 'datetime' AS kind FROM raw_order_reviews WHERE review_answer_timestamp IS NOT NULL
  UNION ALL SELECT 'raw_geolocation' AS table_name, 'geolocation_lat' AS column_name, geolocation_lat AS v, 'coordinate' AS kind FROM raw_geolocation WHERE geolocation_lat IS NOT NULL
  UNION ALL SELECT 'raw_geolocation' AS table_name, 'geolocation_lng' AS column_name, geolocation_lng AS v, 'coordinate' AS kind FROM raw_geolocation WHERE geolocation_lng IS NOT NULL
) AS cells
WHERE (kind = 'datetime' AND NOT coalesce(regexp_full_match(v, ' *[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)? *') AND TRY_CAST(trim(v) AS TIMESTAMP) IS NOT NULL, false)) OR (kind = 'integer' AND NOT coalesce(regexp_full_match(v, ' *[+-]?[0-9]+ *') AND TRY_CAST(v AS INTEGER) IS NOT NULL, false)) OR (kind = 'money' AND NOT coalesce(regexp_full_match(v, ' *[+-]?0*[0-9]{1,8}(\.[0-9]+)? *') AND TRY_CAST(v AS DECIMAL(10,2)) IS NOT NULL, false)) OR (kind = 'coordinate' AND NOT coalesce(regexp_full_match(v, ' *[+-]?0*[0-9]{1,3}(\.[0-9]+)? *') AND TRY_CAST(v AS DECIMAL(23,20)) IS NOT NULL, false))
GROUP BY table_name, column_name, v
