WITH tasks AS (
    SELECT model, count(*) AS n, count(*) FILTER (NOT tests_passed) AS f FROM scoring_results
    WHERE record_id IS NOT NULL AND tests_passed IS NOT NULL GROUP BY model, record_id
)
SELECT model, k, count(*) AS tasks,
       avg(if(f < k, 1,
              1 - exp(lgamma(f + 1) - lgamma(f - k + 1) - lgamma(n + 1) + lgamma(n - k + 1))))
           AS pass_rate
FROM tasks JOIN (VALUES (1), (3), (5)) draws(k) ON n >= k GROUP BY ALL
