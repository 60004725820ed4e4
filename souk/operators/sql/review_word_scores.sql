-- Words of distinct review answers with their scores, over the raw extracts as DuckDB views.
WITH answers AS (
  SELECT DISTINCT review_id, review_score, review_title, review_message FROM silver_order_reviews
), used AS (
  SELECT review_score, unnest(list_distinct(
           regexp_extract_all(lower(coalesce(review_title, '') || ' ' || coalesce(review_message, '')), '[\p{L}\p{M}]+')
         )) AS word
  FROM answers
)
SELECT word, count(*) AS reviews, avg(review_score) AS mean_score,
       count(*) FILTER (review_score = 1) AS one_star, count(*) FILTER (review_score = 5) AS five_star
FROM used GROUP BY word
