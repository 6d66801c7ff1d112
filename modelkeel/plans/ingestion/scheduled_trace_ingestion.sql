-- uses: valid_spans
WITH RECURSIVE seen AS (
    SELECT DISTINCT midnight::DATE AS day, trace_id, span_id, parent_id, end_time,
           input IS NOT NULL AND output IS NOT NULL AS is_complete
    FROM valid_spans, range(TIMESTAMP '2025-02-27', TIMESTAMP '2025-03-03', INTERVAL 1 DAY) d(midnight)
    WHERE written_at >= midnight - INTERVAL 1 HOUR AND written_at < midnight + INTERVAL 25 HOUR
      AND end_time >= midnight - INTERVAL 5 MINUTE AND end_time < midnight + INTERVAL 1442 MINUTE
), rooted AS (
    SELECT day, trace_id, span_id, span_id AS root_span_id
    FROM seen ANTI JOIN (SELECT day, trace_id, span_id AS parent_id FROM seen)
         USING (day, trace_id, parent_id)
    UNION ALL
    SELECT s.day, s.trace_id, s.span_id, root_span_id
    FROM seen s JOIN rooted r ON (s.day, s.trace_id, s.parent_id) = (r.day, r.trace_id, r.span_id)
)
SELECT trace_id, span_id, day, root_span_id,
       root_span_id IS NOT DISTINCT FROM span_id AND is_complete AS is_trace
FROM seen LEFT JOIN rooted USING (day, trace_id, span_id)
WHERE end_time::DATE = day
