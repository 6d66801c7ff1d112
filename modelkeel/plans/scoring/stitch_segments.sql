-- uses: parsed_results
WITH pieces AS (
    SELECT * FROM parsed_results
    WHERE kind = 'segment' AND outcome = 'successful'
      AND custom_id IS NOT NULL AND segment IS NOT NULL
    QUALIFY result_id = max(result_id) OVER (PARTITION BY custom_id, segment)
)
SELECT custom_id, count(*)::INT AS segments, string_agg(reply, '' ORDER BY segment) AS text,
       flatten(list(coalesce(p.token_logprobs, []) ORDER BY segment)) AS token_logprobs,
       last(p.finish_reason ORDER BY segment) AS finish_reason,
       first(p.prompt_tokens ORDER BY segment) AS prompt_tokens,
       last(p.total_tokens ORDER BY segment) - first(p.prompt_tokens ORDER BY segment)
           AS completion_tokens,
       last(p.total_tokens ORDER BY segment) AS total_tokens
FROM pieces p GROUP BY custom_id
