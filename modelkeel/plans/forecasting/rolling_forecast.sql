-- uses: weekly_demand
WITH models AS (
    SELECT state, store_id, sku, n, regr_intercept(y, x) AS a, regr_slope(y, x) AS b
    FROM weekly_demand JOIN range(51, 59) origins(n) ON x <= n GROUP BY ALL HAVING count(*) >= 2
)
SELECT state, store_id, sku, DATE '2024-01-08' + 7 * n::INT AS origin, (x - n)::INT AS horizon,
       week_start, a + b * x AS prediction, y AS actual
FROM models JOIN weekly_demand USING (state, store_id, sku) WHERE x - n IN (1, 2, 3, 4)
