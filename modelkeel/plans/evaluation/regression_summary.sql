WITH pairs AS (
    SELECT deployment, spend AS a, predicted_spend AS p, p - a AS miss,
           rank() OVER by_actual + count(*) OVER by_actual AS a_rank,
           rank() OVER by_predicted + count(*) OVER by_predicted AS p_rank
    FROM (SELECT DISTINCT * FROM production_rows) WHERE isfinite(a) AND isfinite(p)
    WINDOW by_actual AS (PARTITION BY deployment ORDER BY spend),
           by_predicted AS (PARTITION BY deployment ORDER BY predicted_spend)
)
SELECT deployment, count(*) AS row_count, avg(abs(miss)) AS mae, avg(miss ^ 2) AS mse,
       sqrt(mse) AS rmse, 1 - mse / nullif(var_pop(a), 0) AS r2,
       1 - var_pop(miss) / nullif(var_pop(a), 0) AS explained_variance,
       100 * avg(abs(miss / a)) FILTER (a <> 0) AS mape,
       if(bool_and(a >= 0 AND p >= 0), sqrt(avg(ln((1 + abs(p)) / (1 + abs(a))) ^ 2)), NULL) AS rmsle,
       mae / nullif(max(a) - min(a), 0) AS normalized_mae,
       rmse / nullif(max(a) - min(a), 0) AS normalized_rmse,
       median(abs(miss)) AS median_absolute_error,
       nullif(corr(a_rank, p_rank), 'NaN'::DOUBLE) AS spearman
FROM pairs GROUP BY deployment
