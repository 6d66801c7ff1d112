SELECT record_id, dataset, split,
       row_number() OVER (PARTITION BY dataset, split ORDER BY record_id) - 1 AS line_no,
       task, question, choices, answers
FROM bench_records
