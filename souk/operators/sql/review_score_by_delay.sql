-- Expected result of the review_score_by_delay job, over the raw extracts as DuckDB views.
SELECT delivery, review_score, reviews,
       CASE WHEN (sum(reviews) OVER (PARTITION BY delivery)) = 0 THEN NULL ELSE CAST(CAST(((20000 * CAST(reviews AS HUGEINT) + CAST(sum(reviews) OVER (PARTITION BY delivery) AS HUGEINT)) // (2 * CAST(sum(reviews) OVER (PARTITION BY delivery) AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS share_pct
FROM (SELECT CASE WHEN o.delivered_customer_ts IS NULL THEN 'not delivered'
                  WHEN o.is_late_int = 1 THEN 'late' ELSE 'on time' END AS delivery,
             t.review_score, count(*) AS reviews
      FROM (SELECT DISTINCT review_id, order_id, review_score FROM silver_order_reviews) AS t
      JOIN silver_orders AS o ON t.order_id = o.order_id
      GROUP BY 1, 2) AS g
