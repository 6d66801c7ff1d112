-- uses: both_sides
SELECT name AS feature_name, 'Numerical' AS kind, min(x) FILTER (isfinite(x)) AS min_value,
       max(x) FILTER (isfinite(x)) AS max_value, NULL::VARCHAR[] AS allowed_values,
       count(*) - count(x) AS null_count
FROM (SELECT unnest(numbers, recursive := true) FROM both_sides WHERE b = 1) GROUP BY name
UNION ALL
SELECT name, 'Categorical', NULL, NULL,
       if(name = 'is_member', NULL, list_sort(list_distinct(list(x)))), count(*) - count(x)
FROM (SELECT unnest(texts, recursive := true) FROM both_sides WHERE b = 1) GROUP BY name
