-- Expected result of the bronze_geolocation job, over the raw extracts as DuckDB views.
SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state, TIMESTAMP '2024-07-01 00:00:00' AS ingestion_timestamp FROM raw_geolocation
