WITH calls AS (
    SELECT record_id, question, coalesce(strlen(question), 0) AS n,
           CASE WHEN n = 0 THEN 400 WHEN n % 17 = 0 THEN 500 ELSE 200 END AS status_code
    FROM bench_records
)
SELECT record_id::VARCHAR AS custom_id, if(status_code = 200, 'success', 'failure') AS status,
       status_code, CASE status_code WHEN 400 THEN 1 WHEN 500 THEN 3 ELSE n % 3 + 1 END::INT
           AS attempts,
       if(status_code = 200, sha256(question), NULL) AS completion
FROM calls
