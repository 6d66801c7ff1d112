-- uses: weekly_demand
WITH fitted AS (
    SELECT *, regr_intercept(y, x) OVER w AS a, regr_slope(y, x) OVER w AS b
    FROM weekly_demand WHERE is_training WINDOW w AS (PARTITION BY state, store_id, sku)
), models AS (
    SELECT state, store_id, sku, a, b, quantile_cont(y - a - b * x, [0.1, 0.5, 0.9]) AS q
    FROM fitted GROUP BY ALL HAVING count(*) >= 2
), future AS (
    SELECT *, DATE '2024-01-08' + 7 * n::INT AS week_start FROM models, range(52, 60) weeks(n)
)
SELECT state, store_id, sku, week_start, a + b * n AS forecast, forecast + q[1] AS q10,
       forecast + q[2] AS q50, forecast + q[3] AS q90, y AS actual
FROM future LEFT JOIN weekly_demand USING (state, store_id, sku, week_start)
