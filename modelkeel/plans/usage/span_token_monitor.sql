-- uses: valid_spans
WITH calls AS (
    SELECT DISTINCT trace_id, span_id,
           coalesce([a ->> k FOR k IN
               ['/llm.response.model', '/embedding.response.model', '/llm.model',
                '/embedding.model'] IF json_type(a, k) = 'VARCHAR'][1], 'unknown') AS called,
           [coalesce(list_any_value([try_cast(json_extract(a, k)::TEXT AS BIGINT) FOR k IN ks]), 0)
            FOR ks IN [['/embedding.usage.prompt_tokens', '/llm.token_count.prompt',
                        '/llm.usage.prompt_tokens', '/embedding.token_count.prompt'],
                       ['/llm.token_count.completion', '/llm.usage.completion_tokens'],
                       ['/embedding.usage.total_tokens', '/llm.token_count.total',
                        '/embedding.token_count.total', '/llm.usage.total_tokens']]] AS counts,
           counts[1] AS p, counts[2] AS c, counts[3] AS t
    FROM valid_spans WHERE span_type IN ('LLM', 'Embedding')
)
SELECT if(grouping(called) = 1, 'total', 'model') AS scope, coalesce(called, '') AS model,
       count(*) AS requests, sum(p)::BIGINT AS prompt_tokens, sum(c)::BIGINT AS completion_tokens,
       sum(t)::BIGINT AS total_tokens, avg(p) AS avg_prompt_tokens,
       avg(c) AS avg_completion_tokens, avg(t) AS avg_total_tokens
FROM calls GROUP BY ROLLUP (called)
