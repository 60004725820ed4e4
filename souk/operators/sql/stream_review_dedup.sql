-- Expected result of the stream_review_dedup job, over the raw extracts as DuckDB views.
SELECT DISTINCT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp
FROM raw_order_reviews
