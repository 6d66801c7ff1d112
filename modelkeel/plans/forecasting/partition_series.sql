SELECT state, sku, count(*) AS row_count, count(DISTINCT store_id) AS stores,
       min(week_start) AS first_week, max(week_start) AS last_week,
       coalesce(sum(quantity) FILTER (isfinite(quantity)), 0) AS total_quantity
FROM demand_series GROUP BY ALL
