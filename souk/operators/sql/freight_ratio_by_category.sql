-- Expected result of the freight_ratio_by_category job, over the raw extracts as DuckDB views.
SELECT product_category, lines, price, freight,
       CASE WHEN (price) = 0 THEN NULL ELSE CAST(CAST(((20000 * CAST((freight) * 100 AS HUGEINT) + CAST((price) * 100 AS HUGEINT)) // (2 * CAST((price) * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(25,4)) END AS freight_ratio, avg_volume_cm3
FROM (SELECT p.product_category, count(*) AS lines, CAST(sum(i.item_price) AS DECIMAL(20,2)) AS price,
             CAST(sum(i.freight_price) AS DECIMAL(20,2)) AS freight, CAST(avg(p.volume_cm3) AS DOUBLE) AS avg_volume_cm3
      FROM silver_order_items AS i LEFT JOIN silver_products AS p ON i.product_id = p.product_id
      GROUP BY 1) AS g
