SELECT count(*) AS row_count, avg(abs(income / 400 - spend)) AS mae,
       avg((income / 400 - spend) ^ 2) AS mse, sqrt(mse) AS rmse, 1 - mse / var_pop(spend) AS r2
FROM baseline_rows WHERE isfinite(income) AND isfinite(spend)
