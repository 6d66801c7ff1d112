-- uses: valid_spans
WITH tops AS (
    SELECT DISTINCT trace_id, span_id, end_time,
           try_cast(input AS JSON) AS i, try_cast(output AS JSON) AS o
    FROM valid_spans WHERE parent_id IS NULL AND input IS NOT NULL AND output IS NOT NULL
)
SELECT trace_id, span_id, end_time,
       coalesce(json_type(i) = 'OBJECT' AND json_type(o) = 'OBJECT', false) AS is_valid,
       if(is_valid AND json_type(i, 'question') = 'VARCHAR', i ->> 'question', NULL) AS question,
       if(is_valid AND json_type(o, 'answer') = 'VARCHAR', o ->> 'answer', NULL) AS answer,
       if(is_valid AND json_type(o, 'context') = 'VARCHAR', o ->> 'context', NULL) AS context
FROM tops
