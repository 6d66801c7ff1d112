-- uses: weekly_demand
WITH fitted AS (
    SELECT *, regr_intercept(y, x) OVER w AS a, regr_slope(y, x) OVER w AS b
    FROM weekly_demand WHERE is_training WINDOW w AS (PARTITION BY state, store_id, sku)
)
SELECT state, store_id, sku, count(y)::INT AS weeks, if(weeks < 2, 'failed', 'trained') AS status,
       if(weeks < 2, NULL, max(a)) AS intercept, if(weeks < 2, NULL, max(b)) AS slope,
       if(weeks < 2, NULL, sqrt(avg((y - a - b * x) ^ 2))) AS rmse
FROM (SELECT DISTINCT state, store_id, sku FROM demand_series)
LEFT JOIN fitted USING (state, store_id, sku) GROUP BY state, store_id, sku
