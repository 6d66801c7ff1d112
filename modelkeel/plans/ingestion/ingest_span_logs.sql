-- uses: valid_spans
SELECT trace_id, span_id, parent_id, name, span_type, framework, status, start_time, end_time,
       input, output
FROM valid_spans WHERE end_time >= '2025-02-28' AND end_time < '2025-03-02'
