WITH usable AS (
    SELECT node_id, unnest([coalesce(model, ''), 'Aggregate']) AS group_pivot, status_code,
           if(status_code = 200, prompt_tokens::BIGINT, NULL) AS p,
           if(status_code = 200, completion_tokens, NULL) AS c,
           status_code = 200 AND finish_reason = 'length' AS was_cut
    FROM call_log
    WHERE node_id IS NOT NULL
      AND (status_code <> 200 OR status_code = 200 AND response_id IS NOT NULL
           AND prompt_tokens IS NOT NULL AND completion_tokens IS NOT NULL)
)
SELECT node_id, group_pivot, count(*) AS calls, count(*) FILTER (status_code = 200) AS calls_200,
       count(*) FILTER (status_code = 429) AS calls_429, 100 * calls_200 / calls AS pct_200,
       100 * calls_429 / calls AS pct_429, coalesce(sum(p), 0)::BIGINT AS sum_prompt_tokens,
       coalesce(sum(c), 0)::BIGINT AS sum_completion_tokens,
       coalesce(sum(p + c), 0)::BIGINT AS sum_total_tokens, avg(p) AS avg_prompt_tokens,
       avg(c) AS avg_completion_tokens, avg(p + c) AS avg_total_tokens,
       count(*) FILTER (was_cut) AS truncated_calls,
       100 * truncated_calls / nullif(calls_200, 0) AS pct_truncated,
       coalesce(sum(p + c) FILTER (was_cut), 0)::BIGINT AS wasted_tokens
FROM usable GROUP BY node_id, group_pivot
