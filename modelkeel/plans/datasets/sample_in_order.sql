WITH files AS (
    SELECT dataset, split, count(*) AS n, list(record_id ORDER BY record_id) AS ids
    FROM bench_records GROUP BY ALL
), samples AS (
    SELECT 'head' AS style, dataset, split, ids[1:n // 4] AS ids FROM files
    UNION ALL SELECT 'tail', dataset, split, ids[n - n // 4 + 1:n] FROM files
    UNION ALL SELECT 'duplicate', dataset, split, (ids || ids || ids)[1:5 * n // 2] FROM files
)
SELECT style, s.dataset, s.split, line_no, record_id, question
FROM (SELECT *, unnest(ids) AS record_id, unnest(range(len(ids))) AS line_no FROM samples) s
JOIN bench_records USING (record_id)
