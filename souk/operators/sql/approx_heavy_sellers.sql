-- Expected result of the approx_heavy_sellers job, over the raw extracts as DuckDB views.
SELECT seller_id, count(*) AS lines_estimate FROM raw_order_items GROUP BY seller_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM raw_order_items)
