-- Expected result of the customer_seller_distance job, over the raw extracts as DuckDB views.
SELECT pr.order_id, pr.seller_id, pr.lines, pr.freight,
       CASE WHEN cg.geolocation_lat IS NULL OR cg.geolocation_lng IS NULL
                 OR sg.geolocation_lat IS NULL OR sg.geolocation_lng IS NULL THEN NULL
            ELSE 2 * 6371.0 * asin(least(1.0, sqrt(
                pow(sin(radians(CAST(sg.geolocation_lat AS DOUBLE) - CAST(cg.geolocation_lat AS DOUBLE)) / 2), 2)
                + cos(radians(CAST(cg.geolocation_lat AS DOUBLE))) * cos(radians(CAST(sg.geolocation_lat AS DOUBLE)))
                  * pow(sin(radians(CAST(sg.geolocation_lng AS DOUBLE) - CAST(cg.geolocation_lng AS DOUBLE)) / 2), 2)))) END AS distance_km
FROM (SELECT order_id, seller_id, count(*) AS lines, CAST(sum(freight_price) AS DECIMAL(20,2)) AS freight
      FROM silver_order_items WHERE order_id IN (SELECT order_id FROM silver_orders)
      GROUP BY order_id, seller_id) AS pr
LEFT JOIN silver_orders AS o ON pr.order_id = o.order_id
LEFT JOIN silver_customers AS c ON o.customer_id = c.customer_id
LEFT JOIN silver_geolocation AS cg ON c.customer_zip = cg.geolocation_zip
LEFT JOIN silver_sellers AS s ON pr.seller_id = s.seller_id
LEFT JOIN silver_geolocation AS sg ON s.seller_zip = sg.geolocation_zip
