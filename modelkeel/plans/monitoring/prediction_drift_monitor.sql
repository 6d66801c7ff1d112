-- uses: both_sides
WITH kept AS (
    SELECT * FROM both_sides
    WHERE prediction IS NOT NULL AND isfinite(score) AND isfinite(predicted_spend)
), compared AS (
    SELECT d.deployment, b, t, prediction, score, predicted_spend
    FROM (SELECT DISTINCT deployment FROM kept WHERE t = 1) d
    JOIN kept ON b = 1 OR kept.deployment = d.deployment
), sizes AS (
    SELECT deployment, sum(b)::BIGINT AS baseline_count, sum(t)::BIGINT AS target_count
    FROM compared GROUP BY ALL
), cells AS (
    UNPIVOT compared ON score, predicted_spend INTO NAME feature_name VALUE x
), steps AS (
    SELECT deployment, feature_name, lead(x) OVER w - x AS width,
           sum(sum(b)) OVER w / baseline_count - sum(sum(t)) OVER w / target_count AS gap
    FROM cells JOIN sizes USING (deployment)
    GROUP BY deployment, feature_name, x, baseline_count, target_count
    WINDOW w AS (PARTITION BY deployment, feature_name ORDER BY x)
), spreads AS (
    SELECT deployment, feature_name, greatest(stddev_samp(x), 0.001) AS spread
    FROM cells WHERE b = 1 GROUP BY ALL
), shares AS (
    SELECT deployment, sum(b / baseline_count) AS p, sum(t / target_count) AS q
    FROM compared JOIN sizes USING (deployment) GROUP BY deployment, prediction
), metrics AS (
    SELECT deployment, feature_name, 'NormalizedWassersteinDistance' AS metric_name,
           coalesce(sum(abs(gap) * width / spread), 0) AS metric_value
    FROM steps JOIN spreads USING (deployment, feature_name) GROUP BY ALL
    UNION ALL
    SELECT deployment, 'prediction', 'JensenShannonDistance',
           sqrt(sum(if(p > 0, p * log2(2 * p / (p + q)), 0)
                    + if(q > 0, q * log2(2 * q / (p + q)), 0)) / 2)
    FROM shares GROUP BY deployment
)
SELECT *, metric_value > 0.25 AS breached FROM metrics JOIN sizes USING (deployment)
