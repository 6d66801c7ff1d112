-- uses: usable_vectors
WITH pairs AS (
    SELECT q.text_id AS query_id, p.text_id AS passage_id,
           round(list_cosine_similarity(q.v, p.v), 9) AS cosine
    FROM usable_vectors q JOIN usable_vectors p USING (corpus)
    WHERE q.kind = 'query' AND p.kind = 'passage'
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY cosine DESC, passage_id))::INT AS place,
       passage_id, cosine
FROM pairs QUALIFY place <= 10
