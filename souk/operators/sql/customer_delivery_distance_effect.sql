-- Expected result of the customer_delivery_distance_effect job, over the raw extracts as DuckDB views.
SELECT distance_band, band_start_km, pairs, delivered_pairs, late_pairs,
       CAST(CAST(((20000 * CAST(late_pairs AS HUGEINT) + delivered_pairs) // (2 * CAST(NULLIF(delivered_pairs, 0) AS HUGEINT))) AS DECIMAL(38,0))
            * 0.01 AS DECIMAL(5,2)) AS late_pct,
       avg_lead_time_days, avg_distance_km, lines,
       CAST(freight AS DOUBLE) / lines AS avg_freight_per_line
FROM (SELECT CASE WHEN distance_km IS NULL THEN 'unknown'
                  WHEN distance_km >= 2000 THEN '2000+'
                  WHEN distance_km >= 1000 THEN '1000-2000'
                  WHEN distance_km >= 500 THEN '500-1000'
                  WHEN distance_km >= 250 THEN '250-500'
                  WHEN distance_km >= 100 THEN '100-250'
                  WHEN distance_km >= 0 THEN '0-100' END AS distance_band,
             CASE WHEN distance_km IS NULL THEN NULL
                  WHEN distance_km >= 2000 THEN 2000
                  WHEN distance_km >= 1000 THEN 1000
                  WHEN distance_km >= 500 THEN 500
                  WHEN distance_km >= 250 THEN 250
                  WHEN distance_km >= 100 THEN 100
                  WHEN distance_km >= 0 THEN 0 END AS band_start_km,
             count(*) AS pairs,
             count(*) FILTER (WHERE delivered_customer_ts IS NOT NULL) AS delivered_pairs,
             count(*) FILTER (WHERE is_late_int = 1) AS late_pairs,
             avg(lead_time_days) FILTER (WHERE delivered_customer_ts IS NOT NULL) AS avg_lead_time_days,
             avg(distance_km) AS avg_distance_km,
             sum(lines) AS lines,
             sum(freight) AS freight
      FROM (SELECT pr.lines, pr.freight, o.delivered_customer_ts, o.is_late_int, o.lead_time_days,
                   CASE WHEN cg.geolocation_lat IS NULL OR cg.geolocation_lng IS NULL
                             OR sg.geolocation_lat IS NULL OR sg.geolocation_lng IS NULL THEN NULL
                        ELSE 2 * 6371.0 * asin(least(1.0, sqrt(
                            pow(sin(radians(CAST(sg.geolocation_lat AS DOUBLE) - CAST(cg.geolocation_lat AS DOUBLE)) / 2), 2)
                            + cos(radians(CAST(cg.geolocation_lat AS DOUBLE))) * cos(radians(CAST(sg.geolocation_lat AS DOUBLE)))
                              * pow(sin(radians(CAST(sg.geolocation_lng AS DOUBLE) - CAST(cg.geolocation_lng AS DOUBLE)) / 2), 2)))) END AS distance_km
            FROM (SELECT order_id, seller_id, count(*) AS lines, sum(freight_price) AS freight
                  FROM silver_order_items WHERE order_id IN (SELECT order_id FROM silver_orders)
                  GROUP BY order_id, seller_id) AS pr
            LEFT JOIN silver_orders AS o ON pr.order_id = o.order_id
            LEFT JOIN silver_customers AS c ON o.customer_id = c.customer_id
            LEFT JOIN silver_geolocation AS cg ON c.customer_zip = cg.geolocation_zip
            LEFT JOIN silver_sellers AS s ON pr.seller_id = s.seller_id
            LEFT JOIN silver_geolocation AS sg ON s.seller_zip = sg.geolocation_zip) AS d
      GROUP BY 1, 2) AS g
