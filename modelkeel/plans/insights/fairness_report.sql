-- uses: decided
WITH rates AS (
    SELECT attribute, group_value, count(*) AS row_count,
           avg((prediction = 'approve')::INT) AS selection_rate, avg(wrong) AS error_rate
    FROM (SELECT * REPLACE (age::VARCHAR AS age) FROM decided)
    UNPIVOT (group_value FOR attribute IN (gender, segment, age))
    GROUP BY ALL
)
SELECT *, max(selection_rate) OVER w - min(selection_rate) OVER w AS selection_difference,
       min(selection_rate) OVER w / nullif(max(selection_rate) OVER w, 0) AS selection_ratio,
       max(error_rate) OVER w - min(error_rate) OVER w AS error_difference,
       first(group_value) OVER (w ORDER BY selection_rate, group_value) AS lowest_group,
       first(group_value) OVER (w ORDER BY selection_rate DESC, group_value) AS highest_group
FROM rates WINDOW w AS (PARTITION BY attribute)
QUALIFY row_number() OVER (w ORDER BY row_count DESC, group_value) <= 20
