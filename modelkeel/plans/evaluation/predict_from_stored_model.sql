-- uses: usable_vectors
WITH axes AS (
    SELECT text_id, kind, split, label, unnest(v) AS value, generate_subscripts(v, 1) AS axis
    FROM usable_vectors WHERE kind IN ('passage', 'query')
), means AS (
    SELECT label AS class, axis, avg(value) AS mean FROM axes
    WHERE kind = 'passage' AND split = 'train' AND label IS NOT NULL GROUP BY ALL
), distances AS (
    SELECT text_id, class, sum(pow(value - mean, 2)) AS d FROM axes JOIN means USING (axis)
    GROUP BY ALL
), odds AS (
    SELECT *, exp(min(d) OVER (PARTITION BY text_id) - d) AS weight FROM distances
), verdicts AS (
    SELECT text_id, first(class ORDER BY round(d, 9), class) AS prediction,
           list(weight ORDER BY class) AS weights, sum(weight) AS total
    FROM odds GROUP BY text_id
)
SELECT text_id, prediction, [weight / total FOR weight IN weights] AS probabilities,
       label AS ground_truth
FROM eval_vectors LEFT JOIN verdicts USING (text_id)
WHERE kind IN ('passage', 'query')
