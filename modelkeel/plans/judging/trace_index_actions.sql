-- uses: valid_spans
WITH RECURSIVE spans AS (
    SELECT DISTINCT trace_id, span_id, parent_id, span_type, query, try_cast(output AS JSON) AS o,
           try_cast(input AS JSON) AS request, try_cast(documents AS JSON) AS found
    FROM valid_spans
), members(trace_id, span_id, top_id) AS (
    SELECT trace_id, span_id, span_id FROM spans WHERE parent_id IS NULL
    UNION ALL
    SELECT s.trace_id, s.span_id, top_id
    FROM members m JOIN spans s ON s.trace_id = m.trace_id AND s.parent_id = m.span_id
), answers AS (
    SELECT trace_id, span_id AS top_id, json_type(request, 'question') = 'VARCHAR' AS has_question,
           list_distinct(regexp_extract_all(o ->> 'answer', '[^[:space:]]+')) AS said,
           regexp_extract_all(o ->> 'context', '[^[:space:]]+') AS known,
           1 + 4 * len(list_intersect(said, known)) // len(said) AS rating
    FROM spans
    WHERE parent_id IS NULL AND json_type(o, 'answer') = 'VARCHAR'
      AND json_type(o, 'context') = 'VARCHAR' AND len(said) > 0
), lookups AS (
    SELECT s.trace_id, s.span_id, sha256(p.request ->> 'index_content') AS index_id,
           list_distinct(regexp_extract_all(s.query, '[^[:space:]]+')) AS asked,
           regexp_extract_all(
               coalesce(array_to_string(s.found ->> '$[*]."document.content"', ' '), ''),
               '[^[:space:]]+') AS known,
           if(len(asked) > 0, 1 + 4 * len(list_intersect(asked, known)) // len(asked), NULL) AS score
    FROM spans s JOIN spans p ON p.trace_id = s.trace_id AND p.span_id = s.parent_id
    WHERE s.span_type = 'Retrieval' AND json_type(p.request, 'index_content') = 'VARCHAR'
), scored AS (
    SELECT trace_id, top_id, index_id, has_question, rating, max(score) AS score
    FROM lookups JOIN members USING (trace_id, span_id) JOIN answers USING (trace_id, top_id)
    GROUP BY ALL
)
SELECT index_id, 'groundedness' AS metric, count(*) FILTER (rating < 4) AS bad_rows,
       count(*) FILTER (rating < 4 AND score < 4) AS low_rows,
       count(*) FILTER (rating = 5 AND score = 5) AS good_rows, 0.9::DOUBLE AS confidence,
       true AS kept
FROM scored
WHERE has_question AND score IS NOT NULL AND (SELECT avg((rating >= 4)::INT) FROM scored) < 0.7
GROUP BY index_id HAVING low_rows > 0 AND low_rows >= bad_rows / 2
