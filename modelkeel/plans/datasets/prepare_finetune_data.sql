WITH pairs AS (
    SELECT record_id, dataset, regexp_extract_all(question, '[^[:space:]]+') AS asked,
           asked || regexp_extract_all(answers[1], '[^[:space:]]+') AS joined,
           row_number() OVER (PARTITION BY dataset ORDER BY record_id) - 1 AS p,
           count(*) OVER (PARTITION BY dataset) AS n
    FROM bench_records
    WHERE split = 'train' AND task IN ('summary', 'translation')
      AND question <> '' AND answers[1] <> ''
)
SELECT record_id, dataset,
       CASE WHEN p < 8 * n // 10 THEN 'train' WHEN p < 9 * n // 10 THEN 'validation'
            ELSE 'test' END AS subset,
       list_resize(joined, 64, '<pad>') AS tokens, least(len(joined), 64)::INT AS token_count,
       least(len(asked), 64)::INT AS prompt_count, len(joined) > 64 AS truncated
FROM pairs
