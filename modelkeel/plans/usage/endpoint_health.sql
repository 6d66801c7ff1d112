WITH calls AS (
    SELECT minibatch_id, scoring_url, if(isfinite(duration_ms), duration_ms, NULL) AS ms,
           CASE WHEN abs(status_code) BETWEEN 200 AND 299 THEN 'ok'
                WHEN abs(status_code) = 408 THEN 'same'
                WHEN status_code = 424 AND model_code IN (408, 500, 504) THEN 'same'
                WHEN status_code IN (403, 429, 503) THEN 'other'
                WHEN status_code = 404
                     AND reason LIKE '%Specified traffic group could not be found%' THEN 'other'
                WHEN status_code = 424 AND (model_code = 429
                     OR reason IN ('model_not_ready', 'too_few_model_instance')) THEN 'other'
                WHEN status_code >= 500 THEN 'limited' ELSE 'never' END AS retry
    FROM (SELECT DISTINCT * FROM call_log) WHERE scoring_url IS NOT NULL AND status_code IS NOT NULL
)
SELECT minibatch_id, scoring_url, count(*) AS requests, count(*) FILTER (retry = 'ok') AS succeeded,
       count(*) FILTER (retry = 'same') AS retry_same,
       count(*) FILTER (retry = 'other') AS retry_other,
       count(*) FILTER (retry = 'limited') AS retry_limited,
       count(*) FILTER (retry = 'never') AS not_retriable,
       coalesce(quantile_cont(ms, 0.5), 0) AS p50_ms,
       coalesce(quantile_cont(ms, 0.99), 0) AS p99_ms, coalesce(max(ms), 0) AS max_ms
FROM calls GROUP BY ALL
