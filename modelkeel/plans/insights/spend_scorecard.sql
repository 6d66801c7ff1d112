WITH members AS (
    SELECT spend, abs(predicted_spend - spend) AS miss,
           unnest(['all', 'young', 'low_income', 'partner', 'members']) AS cohort,
           unnest([true, age < 30, income < 35000, channel = 'partner', is_member]) AS m
    FROM (SELECT DISTINCT * FROM production_rows) WHERE isfinite(miss)
)
SELECT cohort, count(*) FILTER (m) AS row_count, row_count / count(*) AS share,
       avg(miss) FILTER (m) AS mae, sqrt(avg(miss ^ 2) FILTER (m)) AS rmse,
       1 - rmse ^ 2 / nullif(var_pop(spend) FILTER (m), 0) AS r2,
       coalesce(mae <= 9 AND r2 >= 0.8, false) AS meets_targets
FROM members GROUP BY cohort
