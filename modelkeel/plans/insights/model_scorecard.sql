-- uses: decided
WITH members AS (
    SELECT label = 'approve' AS y, prediction = 'approve' AS p,
           unnest(['all', 'young', 'low_income', 'partner', 'members']) AS cohort,
           unnest([true, age < 30, income < 35000, channel = 'partner', is_member]) AS m
    FROM decided
)
SELECT cohort, count(*) FILTER (m) AS row_count, row_count / count(*) AS share,
       count(*) FILTER (m AND p > y) AS false_positives,
       count(*) FILTER (m AND p < y) AS false_negatives, avg((p = y)::INT) FILTER (m) AS accuracy,
       avg(y::INT) FILTER (m AND p) AS "precision", avg(p::INT) FILTER (m AND y) AS recall,
       coalesce(accuracy >= 0.8 AND recall >= 0.8, false) AS meets_targets
FROM members GROUP BY cohort
