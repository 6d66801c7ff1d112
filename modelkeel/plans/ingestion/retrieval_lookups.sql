-- uses: valid_spans
WITH spans AS (
    SELECT DISTINCT trace_id, span_id, parent_id, span_type, query,
           try_cast(input AS JSON) AS request, try_cast(documents AS JSON) AS found
    FROM valid_spans
)
SELECT s.trace_id, s.span_id, sha256(p.request ->> 'index_content') AS index_hash,
       if(json_type(p.request, 'query_type') = 'VARCHAR', p.request ->> 'query_type', NULL)
           AS query_type,
       try_cast((p.request -> 'top_k')::TEXT AS INT) AS top_k, s.query,
       coalesce([t ->> '$' FOR t IN json_extract(s.found, '$[*]."document.content"')
                 IF json_type(t) = 'VARCHAR'], []) AS texts,
       list_max(try_cast((s.found -> '$[*]."document.score"')::TEXT[] AS DOUBLE[])) AS max_score
FROM spans s JOIN spans p ON p.trace_id = s.trace_id AND p.span_id = s.parent_id
WHERE s.span_type = 'Retrieval' AND json_type(p.request, 'index_content') = 'VARCHAR'
