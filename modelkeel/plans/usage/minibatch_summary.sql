WITH calls AS (
    SELECT *, abs(status_code) // 100 AS hundreds,
           min(event_time) OVER (PARTITION BY minibatch_id) AS started_at
    FROM (SELECT DISTINCT * FROM call_log)
), progress AS (
    SELECT minibatch_id, quantile_cont(ms, [0, 0.5, 0.9, 0.95, 0.99, 1]) AS p
    FROM (SELECT minibatch_id, max(epoch_us(event_time) - epoch_us(started_at)) / 1000 AS ms
          FROM calls GROUP BY minibatch_id, input_row_id)
    GROUP BY ALL
), totals AS (
    SELECT minibatch_id, count(*) AS requests, count(*) FILTER (hundreds = 2) AS requests_2xx,
           count(*) FILTER (hundreds = 4) AS requests_4xx,
           count(*) FILTER (hundreds = 5) AS requests_5xx,
           count(DISTINCT input_row_id) AS input_rows,
           count(DISTINCT input_row_id) FILTER (hundreds = 2) AS succeeded_rows,
           requests - input_rows AS retries,
           coalesce(sum(prompt_tokens) FILTER (hundreds = 2), 0)::BIGINT AS prompt_tokens,
           coalesce(sum(completion_tokens) FILTER (hundreds = 2), 0)::BIGINT AS completion_tokens,
           coalesce(quantile_cont(duration_ms, [0, 0.5, 0.9, 0.95, 0.99, 1])
                        FILTER (isfinite(duration_ms)), [0, 0, 0, 0, 0, 0]) AS d
    FROM calls GROUP BY minibatch_id
)
SELECT * EXCLUDE (d, p), d[1] AS duration_p0_ms, d[2] AS duration_p50_ms, d[3] AS duration_p90_ms,
       d[4] AS duration_p95_ms, d[5] AS duration_p99_ms, d[6] AS duration_p100_ms,
       p[1] AS progress_p0_ms, p[2] AS progress_p50_ms, p[3] AS progress_p90_ms,
       p[4] AS progress_p95_ms, p[5] AS progress_p99_ms, p[6] AS progress_p100_ms
FROM totals JOIN progress USING (minibatch_id)
