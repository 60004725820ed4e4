-- Expected result of the seller_shipping_limit_breaches job, over the raw extracts as DuckDB views.
SELECT seller_id, lines, handed_over_lines, late_handover_lines,
       CASE WHEN handed_over_lines = 0 THEN NULL ELSE CAST(CAST(((20000 * CAST(late_handover_lines AS HUGEINT) + handed_over_lines)
            // (2 * CAST(handed_over_lines AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS late_handover_pct,
       avg_hours_late
FROM (SELECT i.seller_id, count(*) AS lines,
             count(*) FILTER (WHERE o.delivered_carrier_ts IS NOT NULL) AS handed_over_lines,
             count(*) FILTER (WHERE o.delivered_carrier_ts > CAST(i.shipping_limit_date AS TIMESTAMP)) AS late_handover_lines,
             avg(CASE WHEN o.delivered_carrier_ts > CAST(i.shipping_limit_date AS TIMESTAMP)
                      THEN date_sub('second', CAST(i.shipping_limit_date AS TIMESTAMP), o.delivered_carrier_ts) / 3600.0 END) AS avg_hours_late
      FROM raw_order_items AS i JOIN silver_orders AS o ON i.order_id = o.order_id
      GROUP BY i.seller_id) AS g
