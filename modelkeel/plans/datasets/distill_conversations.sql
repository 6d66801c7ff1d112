WITH RECURSIVE teachable AS (
    SELECT record_id, split, messages FROM bench_records
    WHERE task = 'chat'
      AND regexp_full_match(array_to_string(list_transform(messages, lambda m: CASE
              WHEN m.role = 'user' AND NOT regexp_matches(m.content, '[^[:space:]]') THEN 'blank'
              WHEN m.content IS NOT NULL AND m.role IS NOT NULL THEN m.role ELSE 'null' END), '/'),
          'system(/user/assistant)+')
), taught(record_id, contents) AS (
    SELECT record_id, [messages[1].content] FROM teachable
    UNION ALL
    SELECT record_id, list_append(seen, sha256(array_to_string(seen, chr(10)))[1:16])
    FROM (SELECT record_id, list_append(contents, messages[len(contents) + 1].content) AS seen
          FROM taught JOIN teachable USING (record_id) WHERE len(contents) < len(messages))
)
SELECT record_id, split,
       list_transform(t.messages, lambda m, i: {'role': m.role, 'content': contents[i]}) AS messages,
       (len(contents) // 2)::INT AS teacher_turns
FROM teachable t JOIN taught USING (record_id) WHERE len(contents) = len(t.messages)
