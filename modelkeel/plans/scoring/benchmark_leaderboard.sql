-- uses: parsed_results
WITH graded AS (
    SELECT r.dataset, model, if(outcome = 'successful', (end_s - start_s) * 1000, NULL) AS ms,
           nullif(regexp_extract(regexp_replace(
               if(starts_with(prediction, prompt), prediction[length(prompt) + 1:], prediction),
               '^Answer:', ''), '[A-E]'), '') = answers[1] AS is_correct
    FROM parsed_results r JOIN bench_records USING (record_id)
    WHERE kind = 'text' AND task = 'choice' AND answers[1] IS NOT NULL
)
SELECT dataset, model, count(*) AS results, count(*) FILTER (is_correct) AS correct,
       correct / results AS accuracy, avg(ms) FILTER (isfinite(ms)) AS avg_latency_ms,
       (rank() OVER (PARTITION BY dataset ORDER BY accuracy DESC))::INT AS place
FROM graded GROUP BY dataset, model
