-- uses: answer_ratings
WITH ranked AS (
    SELECT index_id, metric, score, rating = 5 AS is_good,
           count(*) OVER (PARTITION BY index_id, metric, score) AS tied,
           rank() OVER (PARTITION BY index_id, metric ORDER BY score) + (tied - 1) / 2 AS mid_rank
    FROM answer_ratings WHERE index_id IS NOT NULL AND score IS NOT NULL AND rating <> 4
), sums AS (
    SELECT index_id, metric, count(*) FILTER (is_good) AS good_count,
           count(*) FILTER (NOT is_good) AS bad_count, avg(score) FILTER (is_good) AS good_mean,
           avg(score) FILTER (NOT is_good) AS bad_mean,
           (good_mean - bad_mean) / nullif(sqrt(
               var_samp(score) FILTER (is_good) / good_count
               + var_samp(score) FILTER (NOT is_good) / bad_count), 0) AS welch_t,
           sum(mid_rank) FILTER (is_good) - good_count * (good_count + 1) / 2 AS u_statistic,
           coalesce((u_statistic - good_count * bad_count / 2) ^ 2
               / nullif(var_samp(mid_rank) * good_count * bad_count / count(*), 0), 0) / 2 AS x
    FROM ranked GROUP BY index_id, metric HAVING good_count > 0 AND bad_count > 0
), tails AS (
    -- The normal tail as one minus the power series of the incomplete gamma function.
    SELECT * EXCLUDE (x),
           CASE WHEN x = 0 THEN 1 WHEN x > 30 THEN 0
                ELSE 1 - list_sum(list_transform(range(200), lambda j:
                    exp((j + 0.5) * ln(x) - x - lgamma(j + 1.5)))) END AS tail
    FROM sums
), tests AS (
    SELECT * EXCLUDE (tail), if(tail < 1e-12, 0, tail) AS p_value,
           p_value < 0.05 AND u_statistic > good_count * bad_count / 2 AND bad_mean < 3 AS is_action
    FROM tails
)
SELECT *, is_action AND rank() OVER (PARTITION BY index_id, is_action ORDER BY p_value) = 1
           AS most_significant
FROM tests
