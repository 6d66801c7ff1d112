WITH planned_rows AS (
    SELECT *, floor((week_start - planned_on) / 7)::INT AS horizon, abs(planned - quantity) AS miss
    FROM demand_series WHERE isfinite(quantity) AND isfinite(planned) AND planned_on IS NOT NULL
)
SELECT CASE WHEN sku IS NOT NULL THEN 'series' WHEN horizon IS NOT NULL THEN 'horizon'
            ELSE 'overall' END AS level,
       state, store_id, sku, horizon, count(*) AS points, avg(miss) AS mae,
       sqrt(avg(miss ^ 2)) AS rmse, 100 * avg(miss / abs(quantity)) FILTER (quantity <> 0) AS mape,
       rmse / nullif(max(quantity) - min(quantity), 0) AS normalized_rmse
FROM planned_rows GROUP BY GROUPING SETS ((), (state, store_id, sku), (horizon))
