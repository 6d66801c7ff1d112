-- uses: both_sides
WITH few_valued AS (
    SELECT f.name FROM (SELECT unnest(numbers) AS f FROM both_sides WHERE b = 1)
    WHERE f.name IN ('age', 'balance')
    GROUP BY ALL HAVING count(DISTINCT [f.x]) < 0.05 * count(*)
), kept AS (
    SELECT * FROM both_sides WHERE has_numbers AND has_texts
), number_cells AS (
    SELECT b, t, unnest(numbers, recursive := true) FROM kept
), steps AS (
    SELECT name, lead(x) OVER w - x AS width,
           sum(sum(b)) OVER w / (SELECT sum(b) FROM kept)
               - sum(sum(t)) OVER w / (SELECT sum(t) FROM kept) AS gap
    FROM number_cells ANTI JOIN few_valued USING (name)
    GROUP BY name, x WINDOW w AS (PARTITION BY name ORDER BY x)
), spreads AS (
    SELECT name, greatest(stddev_samp(x), 0.001) AS spread FROM number_cells WHERE b = 1 GROUP BY ALL
), shares AS (
    SELECT name, sum(b) / (SELECT sum(b) FROM kept) AS p, sum(t) / (SELECT sum(t) FROM kept) AS q
    FROM (SELECT b, t, unnest(texts, recursive := true) FROM kept
          UNION ALL
          SELECT b, t, name, x::VARCHAR FROM number_cells SEMI JOIN few_valued USING (name))
    GROUP BY name, x
), metrics AS (
    SELECT name AS feature_name, 'NormalizedWassersteinDistance' AS metric_name,
           'Numerical' AS data_type, coalesce(sum(abs(gap) * width), 0) / spread AS metric_value
    FROM steps JOIN spreads USING (name) GROUP BY name, spread
    UNION ALL
    SELECT name, 'JensenShannonDistance', 'Categorical',
           sqrt(sum(if(p > 0, p * log2(2 * p / (p + q)), 0)
                    + if(q > 0, q * log2(2 * q / (p + q)), 0)) / 2)
    FROM shares GROUP BY name
)
SELECT *, 0.5::DOUBLE AS threshold_value, metric_value > 0.5 AS breached FROM metrics
UNION ALL SELECT '', 'BaselineRowCount', '', sum(b), NULL, false FROM kept
UNION ALL SELECT '', 'TargetRowCount', '', sum(t), NULL, false FROM kept
