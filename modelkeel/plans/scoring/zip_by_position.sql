-- uses: parsed_results
WITH predictions AS (
    SELECT model, dataset, list(struct_pack(result_id, prediction, record_id) ORDER BY result_id) AS ps
    FROM parsed_results WHERE kind = 'text' GROUP BY ALL
), truth AS (
    SELECT dataset, list(struct_pack(record_id, answers) ORDER BY record_id) AS ts
    FROM bench_records WHERE split = 'test' GROUP BY ALL
), lines AS (
    SELECT model, dataset, unnest(range(greatest(len(ps), len(ts)))) AS line_no,
           unnest(ps) AS p, unnest(ts) AS t
    FROM predictions LEFT JOIN truth USING (dataset)
)
SELECT model, dataset, line_no, p.result_id, p.prediction, t.record_id,
       t.answers[1] AS ground_truth, coalesce(p.record_id = t.record_id, false) AS aligned
FROM lines
