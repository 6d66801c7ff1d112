-- uses: parsed_results
WITH costs AS (
    SELECT model, dataset,
           coalesce(list_sum(list_transform(
               if(kind <> 'embedding', [prompt],
                  [t ->> '$' FOR t IN json_extract(sent, '$.input[*]') IF json_type(t) = 'VARCHAR']),
               lambda t: len(regexp_extract_all(t, '[^[:space:]]+')))), 0)::BIGINT AS words,
           if(kind = 'embedding', 0, coalesce(try_cast((sent -> 'max_tokens')::TEXT AS BIGINT), 10))
               AS reserve
    FROM parsed_results WHERE kind IN ('text', 'segment', 'embedding')
)
SELECT model, dataset, count(*) AS requests, min(words) AS min_length, max(words) AS max_length,
       avg(words) AS avg_length, sum(words)::BIGINT AS prompt_tokens,
       sum(words + reserve)::BIGINT AS total_cost
FROM costs GROUP BY ALL
