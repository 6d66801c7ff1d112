-- uses: both_sides
WITH kept AS (
    SELECT b, t, deployment, event_time::DATE AS day, channel, income, amount::DOUBLE AS amount,
           debt_ratio
    FROM both_sides
    WHERE channel IS NOT NULL AND isfinite(income) AND amount IS NOT NULL AND isfinite(debt_ratio)
), compared AS (
    SELECT d.*, kept.* EXCLUDE (deployment, day)
    FROM (SELECT DISTINCT deployment, day FROM kept WHERE t = 1) d
    JOIN kept ON b = 1 OR (kept.deployment = d.deployment AND kept.day = d.day)
), sizes AS (
    SELECT deployment, day, sum(b) AS baseline_count, sum(t)::BIGINT AS target_count
    FROM compared GROUP BY ALL
), cells AS (
    UNPIVOT compared ON income, amount, debt_ratio INTO NAME feature_name VALUE x
), steps AS (
    SELECT deployment, day, feature_name, lead(x) OVER w - x AS width,
           sum(sum(b)) OVER w / baseline_count - sum(sum(t)) OVER w / target_count AS gap
    FROM cells JOIN sizes USING (deployment, day)
    GROUP BY deployment, day, feature_name, x, baseline_count, target_count
    WINDOW w AS (PARTITION BY deployment, day, feature_name ORDER BY x)
), spreads AS (
    SELECT deployment, day, feature_name, greatest(stddev_samp(x), 0.001) AS spread
    FROM cells WHERE b = 1 GROUP BY ALL
), shares AS (
    SELECT deployment, day, sum(b / baseline_count) AS p, sum(t / target_count) AS q
    FROM compared JOIN sizes USING (deployment, day) GROUP BY deployment, day, channel
), metrics AS (
    SELECT deployment, day, feature_name,
           coalesce(sum(abs(gap) * width / spread), 0) AS metric_value
    FROM steps JOIN spreads USING (deployment, day, feature_name) GROUP BY ALL
    UNION ALL
    SELECT deployment, day, 'channel',
           sqrt(sum(if(p > 0, p * log2(2 * p / (p + q)), 0)
                    + if(q > 0, q * log2(2 * q / (p + q)), 0)) / 2)
    FROM shares GROUP BY deployment, day
)
SELECT deployment, day, feature_name, metric_value, target_count, metric_value > 0.5 AS breached,
       min(day) FILTER (metric_value > 0.5) OVER (PARTITION BY deployment, feature_name)
           AS first_breach
FROM metrics JOIN sizes USING (deployment, day)
