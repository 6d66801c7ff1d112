-- uses: decided
WITH binned AS (
    SELECT wrong, channel AS c, min(debt_ratio) OVER () AS lo, max(debt_ratio) OVER () AS hi,
           if(lo = hi, 0, least(7, floor((debt_ratio - lo) * 8 / (hi - lo))))::INT AS b
    FROM decided WHERE isfinite(debt_ratio) AND channel IS NOT NULL
)
SELECT ['cell', 'debt_bin', 'channel', 'total'][grouping(b, c) + 1] AS scope,
       coalesce(b, -1) AS debt_bin, coalesce(c, '*') AS channel, count(*) AS row_count,
       sum(wrong)::BIGINT AS errors, avg(wrong) AS error_rate
FROM binned GROUP BY CUBE (b, c)
