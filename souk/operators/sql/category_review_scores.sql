-- Expected result of the category_review_scores job, over the raw extracts as DuckDB views.
SELECT product_category, reviews, avg_score, low_score_reviews,
       CAST(CAST(((20000 * CAST(low_score_reviews AS HUGEINT) + reviews) // (2 * CAST(reviews AS HUGEINT))) AS DECIMAL(38,0))
            * 0.01 AS DECIMAL(5,2)) AS low_score_pct
FROM (SELECT c.product_category, count(*) AS reviews, avg(t.review_score) AS avg_score,
             count(*) FILTER (WHERE t.review_score <= 2) AS low_score_reviews
      FROM (SELECT DISTINCT review_id, order_id, review_score FROM silver_order_reviews) AS t
      JOIN (SELECT DISTINCT i.order_id, p.product_category
            FROM silver_order_items AS i LEFT JOIN silver_products AS p ON i.product_id = p.product_id
            WHERE i.order_id IN (SELECT order_id FROM silver_orders)) AS c ON t.order_id = c.order_id
      GROUP BY c.product_category) AS g
