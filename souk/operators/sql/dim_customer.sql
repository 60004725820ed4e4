-- Expected result of the dim_customer job, over the raw extracts as DuckDB views.
SELECT customer_id, customer_city, customer_state, customer_zip,
       customer_city || ', ' || customer_state || ', ' || customer_zip AS powerbi_cust_map_address
FROM (SELECT DISTINCT customer_id, customer_city, customer_state, customer_zip FROM silver_customers) AS c
