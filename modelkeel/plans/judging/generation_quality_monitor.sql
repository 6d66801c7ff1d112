-- uses: answer_ratings
SELECT metric,
       [count(*) FILTER (rating = 1), count(*) FILTER (rating = 2), count(*) FILTER (rating = 3),
        count(*) FILTER (rating = 4), count(*) FILTER (rating = 5)] AS rating_counts,
       count(*) - count(rating) AS unrated, avg((rating >= 4)::INT) AS pass_rate,
       coalesce(avg(rating), 0) AS average_score, count(*) FILTER (rating < 4) AS violations,
       coalesce(pass_rate < 0.7, false) AS pass_rate_breached, average_score < 4 AS average_breached
FROM answer_ratings GROUP BY metric
