-- uses: both_sides
WITH steps AS (
    SELECT name, sum(b) OVER whole AS bs, sum(t) OVER whole AS ts,
           abs(sum(b) OVER below / bs - sum(t) OVER below / ts) AS gap
    FROM (SELECT b, t, unnest(numbers, recursive := true) FROM both_sides WHERE has_numbers)
    WINDOW whole AS (PARTITION BY name), below AS (PARTITION BY name ORDER BY x)
), statistics AS (
    SELECT name, bs, ts, max(gap) AS statistic FROM steps WHERE bs > 0 AND ts > 0 GROUP BY ALL
), tails AS (
    SELECT *, if(statistic = 0, 1, 2 * list_sum(list_transform(range(1, 20000), lambda j:
               (-1) ^ (j - 1) * exp(-2 * j * j * statistic ^ 2 * bs * ts / (bs + ts))))) AS tail
    FROM statistics
)
SELECT name AS feature_name, bs::BIGINT AS baseline_count, ts::BIGINT AS target_count, statistic,
       if(tail < 1e-12, 0, tail) AS p_value, tail < 0.05 AS breached
FROM tails
