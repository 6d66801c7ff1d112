-- uses: decided
WITH marks AS (
    SELECT deployment, class, (label = class)::INT AS is_true, (prediction = class)::INT AS is_said
    FROM decided JOIN (SELECT DISTINCT deployment, unnest([label, prediction]) AS class FROM decided)
        USING (deployment)
), classes AS (
    SELECT deployment, sum(is_true) AS support, sum(is_true * is_said) AS correct,
           coalesce(correct / nullif(sum(is_said), 0), 0) AS p,
           coalesce(correct / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
           covar_pop(is_true, is_said) AS shared, var_pop(is_true) AS of_truth,
           var_pop(is_said) AS of_model
    FROM marks GROUP BY deployment, class
)
SELECT deployment, sum(support)::BIGINT AS row_count, sum(correct) / row_count AS accuracy,
       avg(p) AS macro_precision, avg(r) AS macro_recall, avg(f) AS macro_f1,
       sum(support * p) / row_count AS weighted_precision,
       sum(support * r) / row_count AS weighted_recall, sum(support * f) / row_count AS weighted_f1,
       avg(r) FILTER (support > 0) AS balanced_accuracy,
       coalesce(sum(shared) / nullif(sqrt(sum(of_truth) * sum(of_model)), 0), 0)
           AS matthews_correlation
FROM classes GROUP BY deployment
