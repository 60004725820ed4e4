-- Expected result of the silver_geolocation job, over the raw extracts as DuckDB views.
SELECT * FROM silver_geolocation
