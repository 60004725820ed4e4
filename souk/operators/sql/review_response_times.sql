-- Expected result of the review_response_times job, over the raw extracts as DuckDB views.
SELECT review_score, count(*) AS reviews, avg(h) AS avg_hours, max(h) AS max_hours,
       count(*) FILTER (WHERE h > 720) AS answered_after_30_days,
       count(*) FILTER (WHERE h < 0) AS answered_before_sent
FROM (SELECT review_score, date_sub('second', survey_sent_ts, survey_answered_ts) / 3600.0 AS h
      FROM (SELECT DISTINCT review_id, review_score, survey_sent_ts, survey_answered_ts FROM silver_order_reviews) AS d) AS x
GROUP BY review_score
