-- Expected result of the customer_zip_coverage job, over the raw extracts as DuckDB views.
SELECT customer_state, count(*) AS customers,
       count(*) FILTER (WHERE customer_zip IN (SELECT geolocation_zip FROM silver_geolocation WHERE geolocation_zip IS NOT NULL)) AS located,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(CAST(((20000 * CAST(count(*) FILTER (WHERE customer_zip IN (SELECT geolocation_zip FROM silver_geolocation WHERE geolocation_zip IS NOT NULL)) AS HUGEINT) + CAST(count(*) AS HUGEINT)) // (2 * CAST(count(*) AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS coverage_pct
FROM silver_customers GROUP BY customer_state
