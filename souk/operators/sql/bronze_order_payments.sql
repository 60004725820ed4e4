-- Expected result of the bronze_order_payments job, over the raw extracts as DuckDB views.
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value, TIMESTAMP '2024-07-01 00:00:00' AS ingestion_timestamp FROM raw_order_payments
