-- uses: parsed_results
WITH timed AS (
    SELECT model, start_s, end_s,
           (end_s - start_s) * 1000 / if(batch_size > 0, batch_size, 1) AS ms, 1::BIGINT AS request,
           prompt_tokens AS input_token, completion_tokens AS output_token,
           prompt_tokens + completion_tokens AS total_token, length(prompt) AS input_char,
           length(reply) AS output_char, length(prompt) + length(reply) AS total_char
    FROM parsed_results
    WHERE kind = 'text' AND outcome = 'successful' AND isfinite(start_s) AND isfinite(end_s)
)
SELECT model, unit, count(*) AS results, avg(ms / n) AS avg_ms, quantile_cont(ms / n, 0.5) AS p50_ms,
       quantile_cont(ms / n, 0.9) AS p90_ms, quantile_cont(ms / n, 0.99) AS p99_ms,
       if(max(end_s) > min(start_s), sum(n) / (max(end_s) - min(start_s)), NULL) AS per_second
FROM timed UNPIVOT (n FOR unit IN
    (request, input_token, output_token, total_token, input_char, output_char, total_char))
WHERE n > 0 GROUP BY ALL
