WITH tag_sets AS (
    SELECT DISTINCT inference_id, deployment, list_sort(list_distinct(tags)) AS a,
           list_sort(list_distinct(predicted_tags)) AS p
    FROM production_rows WHERE tags IS NOT NULL AND predicted_tags IS NOT NULL
), per_tag AS (
    SELECT deployment, coalesce(avg((tag IN a)::INT) FILTER (tag IN p), 0) AS pr,
           coalesce(avg((tag IN p)::INT) FILTER (tag IN a), 0) AS re
    FROM (SELECT *, unnest(list_distinct(a || p)) AS tag FROM tag_sets) GROUP BY deployment, tag
), totals AS (
    SELECT deployment, count(*) AS row_count, avg((a = p)::INT) AS accuracy FROM tag_sets GROUP BY ALL
)
SELECT deployment, row_count, count(pr) AS labels, accuracy, avg(pr) AS macro_precision,
       avg(re) AS macro_recall, avg(if(pr + re = 0, 0, 2 * pr * re / (pr + re))) AS macro_f1
FROM totals LEFT JOIN per_tag USING (deployment) GROUP BY ALL
