WITH counted AS (
    SELECT column_name, count(DISTINCT [x]) AS distinct_values, count(*) AS n
    FROM (SELECT age::BIGINT AS age, balance, tenure::BIGINT AS tenure FROM baseline_rows)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (age, balance, tenure))
    GROUP BY ALL
)
SELECT column_name, b.column_type = p.column_type AS compatible,
       CASE WHEN column_name = 'age' THEN 'Numerical'
            WHEN column_name = 'fee' OR distinct_values < 0.05 * n THEN 'Categorical'
            WHEN b.column_type LIKE '%[]' THEN 'Unsupported'
            WHEN b.column_type IN ('VARCHAR', 'BOOLEAN') THEN 'Categorical'
            ELSE 'Numerical' END AS kind,
       distinct_values
FROM (DESCRIBE baseline_rows) b JOIN (DESCRIBE production_rows) p USING (column_name)
LEFT JOIN counted USING (column_name)
