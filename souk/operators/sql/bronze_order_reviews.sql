-- Expected result of the bronze_order_reviews job, over the raw extracts as DuckDB views.
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp, TIMESTAMP '2024-07-01 00:00:00' AS ingestion_timestamp FROM raw_order_reviews
