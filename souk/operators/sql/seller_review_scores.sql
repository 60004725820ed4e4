-- Expected result of the seller_review_scores job, over the raw extracts as DuckDB views.
SELECT seller_id, reviews, avg_score, low_score_reviews,
       CAST(CAST(((20000 * CAST(low_score_reviews AS HUGEINT) + reviews) // (2 * CAST(reviews AS HUGEINT))) AS DECIMAL(38,0))
            * 0.01 AS DECIMAL(5,2)) AS low_score_pct
FROM (SELECT s.seller_id, count(*) AS reviews, avg(t.review_score) AS avg_score,
             count(*) FILTER (WHERE t.review_score <= 2) AS low_score_reviews
      FROM (SELECT DISTINCT review_id, order_id, review_score FROM silver_order_reviews) AS t
      JOIN (SELECT DISTINCT order_id, seller_id FROM silver_order_items
            WHERE order_id IN (SELECT order_id FROM silver_orders)) AS s ON t.order_id = s.order_id
      GROUP BY s.seller_id) AS g
