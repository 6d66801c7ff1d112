SELECT segment, count(*) AS row_count, avg(miss) AS mae, avg(miss ^ 2) AS mse, sqrt(mse) AS rmse,
       if(min(spend) < max(spend), 1 - mse / var_pop(spend), NULL) AS r2,
       median(miss) AS custom_metric
FROM (SELECT DISTINCT *, abs(predicted_spend - spend) AS miss FROM production_rows)
WHERE segment IS NOT NULL AND isfinite(spend) AND isfinite(predicted_spend)
GROUP BY segment
