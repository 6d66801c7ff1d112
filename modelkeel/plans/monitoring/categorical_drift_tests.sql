-- uses: both_sides
WITH counts AS (
    SELECT name, sum(b) AS bn, sum(t) AS tn, count(*) OVER w AS k,
           sum(sum(b)) OVER w AS bs, sum(sum(t)) OVER w AS ts
    FROM (SELECT b, t, unnest(texts, recursive := true) FROM both_sides WHERE has_texts)
    GROUP BY name, x WINDOW w AS (PARTITION BY name)
), statistics AS (
    SELECT name, k,
           sum(((tn + 1) / (ts + k) - (bn + 1) / (bs + k))
               * ln((tn + 1) / (ts + k) / ((bn + 1) / (bs + k)))) AS psi,
           if(k > 1 AND min(bn) > 0, sum((tn - bn * ts / bs) ^ 2 / (bn * ts / bs)), NULL) AS chi
    FROM counts WHERE bs > 0 AND ts > 0 GROUP BY name, k
), tails AS (
    -- One minus the power series of the lower incomplete gamma function.
    SELECT *, if(chi = 0, 1, 1 - list_sum(list_transform(range(200 + 2 * chi::BIGINT), lambda j:
               exp((k / 2 - 0.5 + j) * ln(chi / 2) - chi / 2 - lgamma(k / 2 + 0.5 + j))))) AS tail
    FROM statistics
)
SELECT name AS feature_name, k AS categories, psi, chi AS chi_squared,
       CASE WHEN k = 1 THEN NULL WHEN tail >= 1e-12 THEN tail ELSE 0 END AS p_value
FROM tails
