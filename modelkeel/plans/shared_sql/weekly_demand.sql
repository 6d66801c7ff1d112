-- Each series' demand y in the weeks that have any, with the week's number x.
SELECT state, store_id, sku, week_start, (week_start - DATE '2024-01-08') / 7 AS x,
       week_start < '2025-01-06' AS is_training, sum(quantity) AS y
FROM demand_series WHERE isfinite(quantity) GROUP BY ALL
