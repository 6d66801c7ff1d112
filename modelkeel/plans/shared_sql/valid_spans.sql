-- Spans with valid times, in UTC, with their payloads. Repeated rows stay.
WITH parsed AS (
    SELECT *, try_cast(attributes AS JSON) AS a,
           list_transform([start_time, end_time], lambda t: if(
               regexp_full_match(t, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'),
               try_cast(regexp_replace(t, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) - to_minutes(if(
                   regexp_matches(t, '[+-]\d\d:\d\d$'),
                   (t[-6] || '1')::INT * (t[-5:-4]::INT * 60 + t[-2:]::INT), 0)),
               NULL)) AS times,
           list_transform(
               [['function.inputs', 'inputs'], ['function.output', 'output'],
                ['retrieval.query', 'retrieval.query'],
                ['retrieval.documents', 'retrieval.documents']],
               lambda names: coalesce(
                   list_filter(events, lambda e: e.name = names[1])[1],
                   {'name': '', 'payload': if(json_type(a, '/' || names[2]) = 'VARCHAR',
                                              a ->> ('/' || names[2]), NULL)}).payload) AS payloads
    FROM span_logs
)
SELECT trace_id, span_id, parent_id, name,
       if(json_type(a, 'span_type') = 'VARCHAR', a ->> 'span_type', NULL) AS span_type,
       if(json_type(a, 'framework') = 'VARCHAR', a ->> 'framework', NULL) AS framework,
       if(json_type(a, 'user_id') = 'VARCHAR', a ->> 'user_id', NULL) AS user_id,
       if(json_type(a, 'session_id') = 'VARCHAR', a ->> 'session_id', NULL) AS session_id,
       status.status_code AS status, times[1] AS start_time,
       times[2] AS end_time, payloads[1] AS input, payloads[2] AS output, payloads[3] AS query,
       payloads[4] AS documents, a, written_at
FROM parsed WHERE times[1] IS NOT NULL AND times[2] IS NOT NULL
