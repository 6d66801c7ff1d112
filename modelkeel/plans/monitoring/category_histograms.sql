-- uses: both_sides
WITH counts AS (
    SELECT name, x, sum(b) AS b, sum(t) AS t,
           row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, x) <= 100 AS is_listed
    FROM (SELECT b, t, unnest(texts, recursive := true) FROM both_sides)
    WHERE x IS NOT NULL GROUP BY name, x
)
SELECT name AS feature_name, if(is_listed, x, 'Other') AS category,
       CASE WHEN NOT is_listed THEN 'other' WHEN b = 0 THEN 'new'
            WHEN t = 0 THEN 'vanished' ELSE 'shared' END AS status,
       sum(b)::BIGINT AS baseline_count, sum(t)::BIGINT AS target_count
FROM counts GROUP BY ALL
