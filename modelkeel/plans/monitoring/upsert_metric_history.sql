SELECT deployment, event_time::DATE AS day, 'Accuracy' AS metric_name,
       avg((label = prediction)::INT) AS metric_value, count(*) AS row_count,
       0.7::DOUBLE AS threshold_value,
       CASE WHEN max(written_at) < '2025-02-22' THEN 1
            WHEN max(written_at) < '2025-02-27' THEN 2 ELSE 3 END AS last_run
FROM (SELECT DISTINCT * FROM production_rows)
WHERE label IS NOT NULL AND prediction IS NOT NULL
GROUP BY deployment, day
