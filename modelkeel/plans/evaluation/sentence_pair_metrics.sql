-- uses: usable_vectors
WITH pairs AS (
    SELECT a.corpus, round(list_cosine_similarity(a.v, b.v), 9) AS s, a.pair_score AS g
    FROM usable_vectors a JOIN usable_vectors b ON a.pair_id = b.text_id
    WHERE a.kind = 'sentence' AND isfinite(a.pair_score)
), ranked AS (
    SELECT *, rank() OVER by_s + count(*) OVER by_s AS s_rank,
           rank() OVER by_g + count(*) OVER by_g AS g_rank
    FROM pairs
    WINDOW by_s AS (PARTITION BY corpus ORDER BY s), by_g AS (PARTITION BY corpus ORDER BY g)
), accuracies AS (
    SELECT corpus, avg(((s >= cut) = (g >= 3))::INT) AS accuracy
    FROM pairs JOIN (SELECT DISTINCT corpus, unnest([s, 2]) AS cut FROM pairs) USING (corpus)
    GROUP BY corpus, cut
)
SELECT corpus, count(*) AS pairs, nullif(corr(s, g), 'NaN'::DOUBLE) AS pearson,
       nullif(corr(s_rank, g_rank), 'NaN'::DOUBLE) AS spearman,
       (SELECT max(accuracy) FROM accuracies a WHERE a.corpus = r.corpus) AS best_accuracy
FROM ranked r GROUP BY corpus
