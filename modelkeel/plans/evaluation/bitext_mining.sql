-- uses: usable_vectors
WITH picks AS (
    SELECT s.corpus, s.pair_id,
           first(t.text_id ORDER BY round(list_cosine_similarity(s.v, t.v), 9) DESC, t.text_id) AS pick
    FROM usable_vectors s LEFT JOIN usable_vectors t ON t.corpus = s.corpus AND t.kind = 'target'
    WHERE s.kind = 'source' AND s.pair_id IS NOT NULL GROUP BY s.text_id, s.corpus, s.pair_id
)
SELECT corpus, count(*) AS sources, count(*) FILTER (pick = pair_id) AS "matched",
       "matched" / sources AS match_rate
FROM picks GROUP BY corpus
