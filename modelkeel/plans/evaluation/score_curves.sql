WITH scored AS (
    SELECT DISTINCT inference_id, score, label = 'approve' AS y FROM production_rows
    WHERE label IS NOT NULL AND score BETWEEN 0 AND 1
), overall AS (
    SELECT (SELECT avg((sign(p.score - n.score) + 1) / 2) FROM scored p JOIN scored n ON p.y > n.y)
               AS roc_auc,
           avg(precision_here) FILTER (y) AS precisions,
           avg(-ln(greatest(if(y, score, 1 - score), 1e-15))) AS log_loss
    FROM (SELECT *, avg(y::INT) OVER (ORDER BY score DESC) AS precision_here FROM scored)
)
SELECT t::INT AS threshold_pct, count(*) FILTER (y AND score >= t / 100) AS tp,
       count(*) FILTER (NOT y AND score >= t / 100) AS fp,
       count(*) FILTER (y AND score < t / 100) AS fn,
       count(*) FILTER (NOT y AND score < t / 100) AS tn,
       roc_auc, if(roc_auc IS NULL, NULL, precisions) AS average_precision, log_loss
FROM range(0, 101, 5) thresholds(t), scored, overall GROUP BY t, roc_auc, precisions, log_loss
