-- Expected result of the shared_review_ids job, over the raw extracts as DuckDB views.
SELECT review_id, count(DISTINCT order_id) AS order_count, count(*) AS row_count
FROM raw_order_reviews GROUP BY review_id HAVING count(DISTINCT order_id) >= 2
