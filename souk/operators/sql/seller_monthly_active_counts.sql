-- Expected result of the seller_monthly_active_counts job, over the raw extracts as DuckDB views.
SELECT p.month, count(*) AS active_sellers, count(*) FILTER (WHERE p.month = f.first_month) AS new_sellers
FROM (SELECT DISTINCT i.seller_id, strftime(o.purchase_ts, '%Y-%m') AS month
      FROM silver_order_items AS i JOIN silver_orders AS o ON i.order_id = o.order_id
      WHERE i.seller_id IS NOT NULL) AS p
JOIN (SELECT seller_id, min(month) AS first_month
      FROM (SELECT DISTINCT i.seller_id, strftime(o.purchase_ts, '%Y-%m') AS month
            FROM silver_order_items AS i JOIN silver_orders AS o ON i.order_id = o.order_id
            WHERE i.seller_id IS NOT NULL) AS q
      GROUP BY seller_id) AS f ON p.seller_id = f.seller_id
GROUP BY p.month
