WITH queries AS (
    SELECT text_id AS query_id, hits FROM eval_vectors WHERE kind = 'query'
), merged AS (
    SELECT query_id, p.text_id, p.content, max(h.score) AS best
    FROM (SELECT query_id, unnest(hits) AS h FROM queries)
    JOIN eval_vectors p ON p.text_id = h.text_id AND p.kind = 'passage'
    WHERE isfinite(h.score) GROUP BY ALL
), kept AS (
    SELECT query_id, list(struct_pack(text_id, content, best) ORDER BY best DESC, text_id)[1:3] AS top
    FROM merged GROUP BY query_id
)
SELECT query_id, coalesce(list_transform(top, lambda h: h.text_id), []) AS passage_ids,
       coalesce(list_transform(top, lambda h: h.best), []) AS scores,
       coalesce(array_to_string(list_transform(top, lambda h:
           concat('Content: ', h.content, chr(10), 'Source: ', h.text_id)), repeat(chr(10), 2)), '')
           AS context
FROM queries LEFT JOIN kept USING (query_id)
