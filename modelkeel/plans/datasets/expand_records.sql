WITH listed AS (
    SELECT record_id, dataset, split, list_filter(CASE task
        WHEN 'dialog' THEN [[t.question, t.answer] FOR t IN turns IF t.answer != 'CANNOTANSWER']
        WHEN 'chat' THEN list_transform(messages, lambda m, i: if(
            m.role = 'user' AND messages[i + 1].role = 'assistant',
            [m.content, messages[i + 1].content], NULL))
        ELSE [[question, a] FOR a IN answers] END, lambda p: p[1] != '' AND p[2] != '') AS pairs
    FROM bench_records
)
SELECT record_id, generate_subscripts(pairs, 1) - 1 AS pair_no, dataset, split,
       unnest(pairs)[1] AS prompt, unnest(pairs)[2] AS completion
FROM listed
