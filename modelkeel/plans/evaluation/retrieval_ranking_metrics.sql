-- uses: usable_vectors
WITH ranked AS (
    SELECT q.text_id AS query_id, p.text_id, row_number() OVER (PARTITION BY q.text_id
               ORDER BY round(list_cosine_similarity(q.v, p.v), 9) DESC, p.text_id) AS place
    FROM usable_vectors q JOIN usable_vectors p USING (corpus)
    WHERE q.kind = 'query' AND p.kind = 'passage' QUALIFY place <= 10
), relevant AS (
    SELECT corpus, query_id, j.text_id, max(j.grade) AS grade
    FROM (SELECT corpus, text_id AS query_id, unnest(judgments) AS j
          FROM usable_vectors WHERE kind = 'query')
    WHERE j.text_id IS NOT NULL AND j.grade > 0 GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY grade DESC) AS ideal,
           row_number() OVER (PARTITION BY query_id ORDER BY place NULLS LAST) AS so_far
    FROM relevant LEFT JOIN ranked USING (query_id, text_id)
), per_query AS (
    SELECT corpus, coalesce(sum(grade / log2(place + 1)), 0)
               / sum(grade / log2(ideal + 1)) FILTER (ideal <= 10) AS ndcg,
           coalesce(sum(so_far / place), 0) / count(*) AS ap, coalesce(max(1 / place), 0) AS rr,
           count(place) / count(*) AS recall
    FROM placed GROUP BY corpus, query_id
)
SELECT corpus, count(*) AS queries, avg(ndcg) AS ndcg_at_10, avg(ap) AS map_at_10,
       avg(rr) AS mrr_at_10, avg(recall) AS recall_at_10
FROM per_query GROUP BY corpus
