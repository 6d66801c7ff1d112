-- uses: payload_elements
WITH inputs AS (
    SELECT source, event_time::DATE AS day, amount, channel FROM payload_elements
    WHERE log_type = 'model_inputs' AND source IS NOT NULL
      AND amount IS NOT NULL AND channel IS NOT NULL
), compared AS (
    SELECT *, 0 AS b, 1 AS t FROM inputs
    UNION ALL SELECT * REPLACE (day + 1 AS day), 1, 0 FROM inputs
), sizes AS (
    SELECT source, day, sum(b) AS bs, sum(t) AS ts,
           greatest(stddev_samp(amount) FILTER (b = 1), 0.001) AS spread
    FROM compared GROUP BY source, day HAVING bs > 0 AND ts > 0
), steps AS (
    SELECT source, day, (lead(amount) OVER w - amount) / spread AS width,
           sum(sum(b / bs - t / ts)) OVER w AS gap
    FROM compared JOIN sizes USING (source, day) GROUP BY source, day, amount, spread
    WINDOW w AS (PARTITION BY source, day ORDER BY amount)
), shares AS (
    SELECT source, day, sum(b) / bs AS p, sum(t) / ts AS q
    FROM compared JOIN sizes USING (source, day) GROUP BY source, day, channel, bs, ts
), metrics AS (
    SELECT source, day, 'amount' AS feature_name, coalesce(sum(abs(gap) * width), 0) AS metric_value
    FROM steps GROUP BY ALL
    UNION ALL
    SELECT source, day, 'channel',
           sqrt(sum(if(p > 0, p * log2(2 * p / (p + q)), 0)
                    + if(q > 0, q * log2(2 * q / (p + q)), 0)) / 2)
    FROM shares GROUP BY source, day
)
SELECT source, day, feature_name, bs::BIGINT AS baseline_count, ts::BIGINT AS target_count,
       metric_value, metric_value > 0.1 AS breached
FROM metrics JOIN sizes USING (source, day)
