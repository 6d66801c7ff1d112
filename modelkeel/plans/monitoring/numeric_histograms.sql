-- uses: both_sides
WITH cells AS (
    SELECT * FROM (SELECT b, t, unnest(numbers, recursive := true) FROM both_sides) WHERE isfinite(x)
), ranges AS (
    SELECT name, min(x) AS low, max(x) AS high,
           if(low = high, 1, ceil(log2(least(sum(b), sum(t))) + 1))::INT AS k,
           CASE WHEN low < high THEN 0 WHEN low = 0 THEN 0.005 ELSE abs(low) * 0.005 END AS margin
    FROM cells GROUP BY name HAVING sum(b) > 0 AND sum(t) > 0
), filled AS (
    SELECT name, if(k = 1, 0, least(k - 1, floor((x - low) * k / (high - low)))) AS bin,
           sum(b) AS b, sum(t) AS t
    FROM cells JOIN ranges USING (name) GROUP BY ALL
)
SELECT name AS feature_name, bin::INT AS bin_no,
       low + bin * (high - low) / k - margin AS lower_bound,
       low + (bin + 1) * (high - low) / k + margin AS upper_bound,
       coalesce(b, 0)::BIGINT AS baseline_count, coalesce(t, 0)::BIGINT AS target_count
FROM (SELECT *, unnest(range(k)) AS bin FROM ranges) LEFT JOIN filled USING (name, bin)
