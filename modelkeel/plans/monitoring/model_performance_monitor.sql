WITH decided AS (
    SELECT * FROM production_rows WHERE label IS NOT NULL AND prediction IS NOT NULL
), classes AS (
    SELECT deployment, class, count(*) AS n, avg((label = prediction)::INT) AS accuracy,
           coalesce(avg((label = class)::INT) FILTER (prediction = class), 0) AS class_precision,
           coalesce(avg((prediction = class)::INT) FILTER (label = class), 0) AS class_recall
    FROM (SELECT DISTINCT deployment, unnest([label, prediction]) AS class FROM decided)
    JOIN decided USING (deployment) GROUP BY ALL
), errors AS (
    SELECT deployment, predicted_spend - spend AS error FROM production_rows
    WHERE isfinite(spend) AND isfinite(predicted_spend)
), metrics(deployment, metric_name, metric_value, n) AS (
    SELECT deployment, 'Accuracy', max(accuracy), max(n) FROM classes GROUP BY 1
    UNION ALL SELECT deployment, 'Precision', avg(class_precision), max(n) FROM classes GROUP BY 1
    UNION ALL SELECT deployment, 'Recall', avg(class_recall), max(n) FROM classes GROUP BY 1
    UNION ALL
    SELECT deployment, 'MeanAbsoluteError', avg(abs(error)), count(*) FROM errors GROUP BY 1
    UNION ALL
    SELECT deployment, 'RootMeanSquaredError', sqrt(avg(error ^ 2)), count(*) FROM errors GROUP BY 1
), limits(metric_name, threshold, direction) AS (
    VALUES ('Accuracy', 0.7::DOUBLE, -1), ('Precision', 0.7, -1), ('Recall', 0.7, -1),
           ('MeanAbsoluteError', 9, 1), ('RootMeanSquaredError', 15, 1)
)
SELECT deployment, metric_name, metric_value, coalesce(n, 0) AS row_count,
       threshold AS threshold_value,
       coalesce(sign(metric_value - threshold) = direction, false) AS breached
FROM (SELECT DISTINCT deployment, limits.* FROM production_rows, limits)
LEFT JOIN metrics USING (deployment, metric_name)
