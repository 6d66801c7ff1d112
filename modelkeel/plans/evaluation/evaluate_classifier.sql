WITH scored AS (
    SELECT label, CASE WHEN income < 35000 OR debt_ratio >= 0.45 THEN 'decline'
                       WHEN income >= 45000 THEN 'approve' ELSE 'review' END AS guess
    FROM baseline_rows WHERE label <> '' AND isfinite(income) AND isfinite(debt_ratio)
), classes AS (
    SELECT label AS class_name FROM scored UNION SELECT guess FROM scored
), cells AS (
    SELECT a.class_name, b.class_name AS other,
           (SELECT count(*) FROM scored WHERE label = a.class_name AND guess = b.class_name) AS n
    FROM classes a, classes b
), scores AS (
    SELECT class_name, sum(n)::BIGINT AS support,
           (SELECT count(*) FROM scored WHERE guess = class_name) AS predicted,
           list(n ORDER BY other) AS confusion, sum(n) FILTER (other = class_name) AS hits
    FROM cells GROUP BY class_name
)
SELECT * EXCLUDE (hits), if(predicted = 0, 0, hits / predicted) AS "precision",
       if(support = 0, 0, hits / support) AS recall, 2 * hits / (support + predicted) AS f1,
       sum(hits) OVER () / sum(support) OVER () AS accuracy, avg(f1) OVER () AS macro_f1
FROM scores
