-- uses: both_sides
SELECT name AS feature_name, x AS category, if(sum(b) = 0, 'new', 'vanished') AS status,
       sum(b)::BIGINT AS baseline_count, sum(t)::BIGINT AS target_count
FROM (SELECT b, t, unnest(texts, recursive := true) FROM both_sides)
WHERE x IS NOT NULL GROUP BY name, x HAVING sum(b) = 0 OR sum(t) = 0
