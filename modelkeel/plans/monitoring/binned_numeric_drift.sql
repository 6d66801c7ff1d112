-- uses: both_sides
WITH cells AS (
    SELECT b, t, unnest(numbers, recursive := true) FROM both_sides WHERE has_numbers
), ranges AS (
    SELECT name, min(x) AS low, max(x) AS high, sum(b) AS bs, sum(t) AS ts,
           if(low = high, 1, ceil(log2(least(bs, ts)) + 1))::INT AS k
    FROM cells GROUP BY name HAVING bs > 0 AND ts > 0
), filled AS (
    SELECT name, if(k = 1, 0, least(k - 1, floor((x - low) * k / (high - low)))) AS bin,
           sum(b) AS b, sum(t) AS t
    FROM cells JOIN ranges USING (name) GROUP BY ALL
), shares AS (
    SELECT name, k, coalesce(b, 0) / bs AS p, coalesce(t, 0) / ts AS q,
           (coalesce(b, 0) + 1) / (bs + k) AS sp, (coalesce(t, 0) + 1) / (ts + k) AS sq
    FROM (SELECT *, unnest(range(k)) AS bin FROM ranges) LEFT JOIN filled USING (name, bin)
)
SELECT name AS feature_name, k AS bins,
       sqrt(sum(if(p > 0, p * log2(2 * p / (p + q)), 0)
                + if(q > 0, q * log2(2 * q / (p + q)), 0)) / 2) AS js_distance,
       sum((sq - sp) * ln(sq / sp)) AS psi
FROM shares GROUP BY ALL
