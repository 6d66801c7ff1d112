WITH points AS (
    SELECT spend, predicted_spend, unnest(['residuals', 'predicted_true']) AS chart,
           unnest([predicted_spend - spend, spend]) AS v
    FROM (SELECT DISTINCT * FROM production_rows) WHERE isfinite(spend) AND isfinite(predicted_spend)
), bins AS (
    SELECT *, unnest(range(10))::INT AS bin_no
    FROM (SELECT chart, min(v) AS lo, max(v) AS hi FROM points GROUP BY chart)
)
SELECT b.chart, bin_no, lo + bin_no * (hi - lo) / 10 AS lower_bound,
       lo + (bin_no + 1) * (hi - lo) / 10 AS upper_bound, count(v) AS row_count,
       avg(spend) AS mean_spend, avg(predicted_spend) AS mean_predicted,
       stddev_pop(predicted_spend) AS stddev_predicted
FROM bins b LEFT JOIN points p
  ON p.chart = b.chart AND bin_no = if(lo = hi, 0, least(9, floor((v - lo) * 10 / (hi - lo))))
GROUP BY ALL
