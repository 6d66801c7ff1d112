-- uses: parsed_results
WITH keyed AS (
    SELECT result_id, sha256(regexp_replace(prompt, '[^A-Za-z0-9 ]', '', 'g')) AS prompt_key
    FROM parsed_results WHERE kind = 'text'
), tests AS (
    SELECT *, sha256(regexp_replace(question, '[^A-Za-z0-9 ]', '', 'g')) AS prompt_key
    FROM bench_records WHERE split = 'test'
)
SELECT result_id, prompt_key, count(record_id) AS candidates, max(record_id) AS matched_record_id,
       coalesce(last(answers[1] ORDER BY record_id), '') AS ground_truth
FROM keyed LEFT JOIN tests USING (prompt_key) GROUP BY ALL
