-- uses: weekly_demand
WITH models AS (
    SELECT state, store_id, sku, n, regr_intercept(y, x) AS a, regr_slope(y, x) AS b
    FROM weekly_demand JOIN range(51, 59, 2) origins(n) ON x <= n GROUP BY ALL HAVING count(*) >= 2
), trials AS (
    SELECT state, store_id, sku, (x - n)::INT AS horizon, y, abs(a + b * x - y) AS miss
    FROM models JOIN weekly_demand USING (state, store_id, sku)
    WHERE x - n IN (1, 2, 3, 4, 5, 6, 7, 8)
)
SELECT CASE WHEN sku IS NOT NULL THEN 'series' WHEN horizon IS NOT NULL THEN 'horizon'
            ELSE 'overall' END AS level,
       state, store_id, sku, horizon, count(*) AS points, avg(miss) AS mae,
       sqrt(avg(miss ^ 2)) AS rmse, 100 * avg(miss / abs(y)) FILTER (y <> 0) AS mape,
       rmse / nullif(max(y) - min(y), 0) AS normalized_rmse
FROM trials GROUP BY GROUPING SETS ((), (state, store_id, sku), (horizon))
