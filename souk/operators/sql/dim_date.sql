-- Expected result of the dim_date job, over the raw extracts as DuckDB views.
SELECT date_key,
       CAST(year(date_key) AS INTEGER) AS year_num, CAST(month(date_key) AS INTEGER) AS month_num,
       CAST(day(date_key) AS INTEGER) AS day_num,
       rpad(strftime(date_key, '%B'), 9, ' ') AS month_name,
       rpad(strftime(date_key, '%A'), 9, ' ') AS weekday_name,
       CAST(quarter(date_key) AS INTEGER) AS quarter_num
FROM dim_date
