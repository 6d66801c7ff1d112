-- uses: weekly_demand
WITH state_weeks AS (
    SELECT state, x, sum(y) AS total FROM weekly_demand WHERE is_training GROUP BY ALL
), states AS (
    SELECT state, regr_intercept(total, x) AS a, regr_slope(total, x) AS b, sum(total) AS whole,
           count(*) FILTER (total <> 0) AS active
    FROM state_weeks GROUP BY state HAVING count(*) >= 2 AND whole <> 0
), leaves AS (
    SELECT state, store_id, sku, a, b, sum(if(total = 0, 0, y / total / active)) AS mean_share,
           sum(y / whole) AS total_share
    FROM weekly_demand JOIN state_weeks USING (state, x) JOIN states USING (state) GROUP BY ALL
)
SELECT CASE grouping(state, store_id, sku) WHEN 0 THEN 'sku' WHEN 1 THEN 'store'
            WHEN 3 THEN 'state' ELSE 'total' END AS level,
       state, store_id, sku, DATE '2024-01-08' + 7 * n::INT AS week_start,
       sum((a + b * n) * mean_share) AS forecast, sum((a + b * n) * total_share) AS forecast_by_totals
FROM leaves, range(52, 60) weeks(n) GROUP BY n, ROLLUP (state, store_id, sku)
