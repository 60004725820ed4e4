-- One row per parcel and day on the road, counted, over the raw extracts as DuckDB views.
WITH sent AS (
  SELECT c.customer_state, CAST(o.delivered_carrier_ts AS DATE) AS start, CAST(o.delivered_customer_ts AS DATE) AS arrival,
         CAST(o.estimated_ts AS DATE) AS promised, lower(trim(o.order_status)) = 'shipped' AS shipped
  FROM silver_orders AS o
  JOIN raw_orders AS r ON o.order_id = r.order_id AND r.order_delivered_carrier_date IS NOT NULL
  LEFT JOIN silver_customers AS c ON o.customer_id = c.customer_id
), days AS (
  SELECT CAST(unnest(generate_series(min(start), greatest(max(start), max(arrival)), INTERVAL 1 DAY)) AS DATE) AS day FROM sent
)
SELECT d.day, s.customer_state, count(*) AS parcels, count(*) FILTER (s.promised <= d.day) AS overdue
FROM sent AS s
JOIN days AS d ON d.day >= s.start AND (d.day < s.arrival OR s.arrival IS NULL AND s.shipped)
GROUP BY d.day, s.customer_state
