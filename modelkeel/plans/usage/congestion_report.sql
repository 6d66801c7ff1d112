WITH waits AS (
    SELECT time_bucket(INTERVAL 180 SECONDS, event_time) AS window_start, input_row_id,
           max(wait_s) AS wait
    FROM call_log WHERE status_code = 200 AND isfinite(wait_s) GROUP BY ALL
)
SELECT window_start, count(*) AS requests, round(quantile_cont(wait, 0.9), 6) AS p90_wait_s,
       CASE WHEN p90_wait_s < 5 THEN 'free' WHEN p90_wait_s < 10 THEN 'saturated'
            ELSE 'congested' END AS state
FROM waits GROUP BY window_start
