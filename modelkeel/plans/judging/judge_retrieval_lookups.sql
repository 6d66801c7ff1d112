-- uses: valid_spans
WITH spans AS (
    SELECT DISTINCT trace_id, span_id, parent_id, span_type, query,
           try_cast(input AS JSON) AS request, try_cast(documents AS JSON) AS found
    FROM valid_spans
), judged AS (
    SELECT sha256(p.request ->> 'index_content') AS index_hash,
           list_distinct(regexp_extract_all(s.query, '[^[:space:]]+')) AS asked,
           regexp_extract_all(
               coalesce(array_to_string(s.found ->> '$[*]."document.content"', ' '), ''),
               '[^[:space:]]+') AS known,
           if(len(asked) > 0, 1 + 4 * len(list_intersect(asked, known)) // len(asked), NULL)
               AS rating
    FROM spans s JOIN spans p ON p.trace_id = s.trace_id AND p.span_id = s.parent_id
    WHERE s.span_type = 'Retrieval' AND json_type(p.request, 'index_content') = 'VARCHAR'
)
SELECT index_hash, count(*) AS lookups, count(rating) AS rated, avg((rating >= 4)::INT) AS pass_rate,
       avg(rating) AS average_score, coalesce(pass_rate < 0.7, false) AS breached
FROM judged GROUP BY index_hash
