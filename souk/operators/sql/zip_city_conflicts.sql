-- Expected result of the zip_city_conflicts job, over the raw extracts as DuckDB views.
SELECT geolocation_zip, count(DISTINCT geolocation_city) AS city_variants,
       count(DISTINCT geolocation_state) AS state_variants, count(*) AS row_count
FROM geolocation_rows GROUP BY geolocation_zip
HAVING count(DISTINCT geolocation_city) > 1 OR count(DISTINCT geolocation_state) > 1
