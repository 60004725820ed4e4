-- Silver tables rebuilt from the raw extracts, shared by the reference queries.
silver_orders AS (
  SELECT order_id, customer_id, order_status,
         CASE WHEN _p > _h THEN _h ELSE _p END AS purchase_ts,
         CASE WHEN _p > _h THEN _p ELSE _h END AS delivered_carrier_ts,
         CASE WHEN _c IS NULL AND order_status = 'delivered' THEN 'Imputed Carrier Date'
              WHEN _p > _c THEN 'Swapped Dates'
              ELSE 'Valid' END AS logistics_quality_flag,
         _a AS approval_ts, _d AS delivered_customer_ts, _e AS estimated_ts,
         CAST(date_sub('day', _p, _c) AS INTEGER) AS seller_to_carrier_lead_time,
         CAST(date_sub('day', _e, _d) AS INTEGER) AS delay_days,
         CAST(date_sub('day', _p, _d) AS INTEGER) AS lead_time_days,
         CASE WHEN CAST(_d AS DATE) > CAST(_e AS DATE) THEN 1 ELSE 0 END AS is_late_int,
         TIMESTAMP '2024-07-01 00:00:00' AS silver_ingestion_ts,
         _p AS raw_purchase_ts
  FROM (SELECT *,
               CAST(order_purchase_timestamp AS TIMESTAMP) AS _p,
               CAST(order_approved_at AS TIMESTAMP) AS _a,
               CAST(order_delivered_carrier_date AS TIMESTAMP) AS _c,
               CAST(order_delivered_customer_date AS TIMESTAMP) AS _d,
               CAST(order_estimated_delivery_date AS TIMESTAMP) AS _e,
               coalesce(CAST(order_delivered_carrier_date AS TIMESTAMP),
                        CAST(order_approved_at AS TIMESTAMP)) AS _h
        FROM raw_orders) AS o
),
silver_order_items AS (
  SELECT order_id, CAST(order_item_id AS INTEGER) AS item_seq, product_id, seller_id,
         CAST(price AS DECIMAL(10,2)) AS item_price,
         CAST(freight_value AS DECIMAL(10,2)) AS freight_price,
         CAST(CAST(price AS DECIMAL(18,6)) + CAST(freight_value AS DECIMAL(18,6)) AS DECIMAL(19,6)) AS total_item_value,
         TIMESTAMP '2024-07-01 00:00:00' AS silver_ingestion_ts
  FROM raw_order_items
),
silver_order_payments AS (
  SELECT order_id, CAST(payment_sequential AS INTEGER) AS payment_seq, payment_type,
         CAST(payment_installments AS INTEGER) AS installments,
         CAST(payment_value AS DECIMAL(10,2)) AS payment_value,
         TIMESTAMP '2024-07-01 00:00:00' AS silver_ingestion_ts
  FROM raw_order_payments
),
silver_customers AS (
  SELECT customer_id, customer_unique_id,
         trim(customer_zip_code_prefix) AS customer_zip,
         upper(trim(customer_city)) AS customer_city,
         upper(trim(substring(customer_state, 1, 2))) AS customer_state,
         TIMESTAMP '2024-07-01 00:00:00' AS silver_ingestion_ts
  FROM raw_customers
),
silver_order_reviews AS (
  SELECT review_id, order_id, CAST(review_score AS INTEGER) AS review_score,
         trim(review_comment_title) AS review_title,
         trim(review_comment_message) AS review_message,
         CAST(review_creation_date AS TIMESTAMP) AS survey_sent_ts,
         CAST(review_answer_timestamp AS TIMESTAMP) AS survey_answered_ts,
         TIMESTAMP '2024-07-01 00:00:00' AS silver_ingestion_ts
  FROM raw_order_reviews
),
silver_product_category AS (
  SELECT upper(trim(product_category_name)) AS product_category_name_pg,
         upper(trim(product_category_name_english)) AS product_category_name_en,
         TIMESTAMP '2024-07-01 00:00:00' AS silver_ingestion_ts
  FROM raw_category_names
),
silver_products AS (
  SELECT p.product_id,
         upper(trim(c.product_category_name_english)) AS product_category,
         CAST(p.product_name_lenght AS INTEGER) AS product_name_length,
         CAST(p.product_description_lenght AS INTEGER) AS product_description_length,
         CAST(p.product_photos_qty AS INTEGER) AS product_photos_qty,
         CAST(p.product_weight_g AS DECIMAL(10,2)) AS product_weight_g,
         CAST(p.product_length_cm AS DECIMAL(10,2)) AS product_length_cm,
         CAST(p.product_height_cm AS DECIMAL(10,2)) AS product_height_cm,
         CAST(p.product_width_cm AS DECIMAL(10,2)) AS product_width_cm,
         CAST(CAST(p.product_length_cm AS DECIMAL(10,2)) * CAST(p.product_height_cm AS DECIMAL(10,2))
              * CAST(p.product_width_cm AS DECIMAL(10,2)) AS DECIMAL(32,6)) AS volume_cm3,
         TIMESTAMP '2024-07-01 00:00:00' AS silver_ingestion_ts
  FROM raw_products AS p
  LEFT JOIN raw_category_names AS c ON p.product_category_name = c.product_category_name
),
silver_sellers AS (
  SELECT seller_id,
         trim(seller_zip_code_prefix) AS seller_zip,
         upper(trim(seller_city)) AS seller_city,
         upper(trim(substring(seller_state, 1, 2))) AS seller_state,
         TIMESTAMP '2024-07-01 00:00:00' AS silver_ingestion_ts
  FROM raw_sellers
),
geolocation_rows AS (
  SELECT trim(geolocation_zip_code_prefix) AS geolocation_zip,
         CAST(geolocation_lat AS DECIMAL(23,20)) AS geolocation_lat,
         CAST(geolocation_lng AS DECIMAL(23,20)) AS geolocation_lng,
         upper(trim(geolocation_city)) AS geolocation_city,
         upper(trim(substring(geolocation_state, 1, 2))) AS geolocation_state
  FROM raw_geolocation
),
silver_geolocation AS (
  SELECT geolocation_zip, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state,
         TIMESTAMP '2024-07-01 00:00:00' AS silver_ingestion_ts
  FROM (SELECT *, row_number() OVER (
               PARTITION BY geolocation_zip
               ORDER BY geolocation_lat ASC NULLS LAST, geolocation_lng ASC NULLS FIRST,
                        geolocation_city ASC NULLS FIRST, geolocation_state ASC NULLS FIRST) AS _rn
        FROM geolocation_rows) AS g
  WHERE _rn = 1
),
order_lines AS (
  SELECT order_id, sum(item_price) AS total_item_sales, sum(freight_price) AS total_freight,
         sum(total_item_value) AS total_cost, max(item_seq) AS max_item_seq
  FROM silver_order_items GROUP BY order_id
),
order_payments_sum AS (
  SELECT order_id, sum(payment_value) AS paid, max(payment_seq) AS max_payment_seq
  FROM silver_order_payments GROUP BY order_id
),
dim_date AS (
  SELECT CAST(d AS DATE) AS date_key
  FROM (SELECT min(CAST(purchase_ts AS DATE)) AS lo, max(CAST(purchase_ts AS DATE)) AS hi FROM silver_orders) AS b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS s(d)
  WHERE b.lo IS NOT NULL
),
fact_sales AS (
  SELECT o.order_id, o.customer_id, CAST(o.purchase_ts AS DATE) AS purchase_date_key,
         CAST(l.total_item_sales AS DECIMAL(20,2)) AS total_item_sales,
         CAST(l.total_freight AS DECIMAL(20,2)) AS total_freight,
         CAST(l.total_cost AS DECIMAL(29,6)) AS total_cost,
         CAST(coalesce(p.paid, 0) AS DECIMAL(20,2)) AS total_amount_paid,
         CAST(coalesce(p.max_payment_seq, 0) AS INTEGER) AS total_installment_number,
         o.order_status
  FROM silver_orders AS o
  LEFT JOIN order_lines AS l ON o.order_id = l.order_id
  LEFT JOIN order_payments_sum AS p ON o.order_id = p.order_id
)
