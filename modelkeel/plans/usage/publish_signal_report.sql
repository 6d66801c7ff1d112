WITH counts AS (
    SELECT node_id, model, count(*)::DOUBLE AS num_calls,
           (count(*) FILTER (status_code = 429))::DOUBLE AS num_calls_with_status_code_429
    FROM call_log WHERE node_id IS NOT NULL AND model IS NOT NULL AND status_code IS NOT NULL
    GROUP BY ALL
)
SELECT 'token_usage' AS signal, metric_name, node_id AS group_name, sum(n) AS metric_value,
       list(model ORDER BY model) AS dimensions, list(n ORDER BY model) AS dimension_values
FROM counts UNPIVOT (n FOR metric_name IN (num_calls, num_calls_with_status_code_429))
GROUP BY ALL
