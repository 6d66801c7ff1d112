WITH fills AS (
    SELECT median(age::DOUBLE) AS age, median(income) FILTER (isfinite(income)) AS income,
           median(debt_ratio) FILTER (isfinite(debt_ratio)) AS debt_ratio,
           mode(channel ORDER BY channel) AS channel, mode(merchant ORDER BY merchant) AS merchant
    FROM production_rows
)
SELECT inference_id, coalesce(p.age, f.age) AS age, coalesce(p.income, f.income) AS income,
       coalesce(p.debt_ratio, f.debt_ratio) AS debt_ratio,
       coalesce(p.channel, f.channel) AS channel, coalesce(p.merchant, f.merchant) AS merchant,
       (p.age IS NULL AND f.age IS NOT NULL)::INT
           + (p.income IS NULL AND f.income IS NOT NULL)::INT
           + (p.debt_ratio IS NULL AND f.debt_ratio IS NOT NULL)::INT
           + (p.channel IS NULL AND f.channel IS NOT NULL)::INT
           + (p.merchant IS NULL AND f.merchant IS NOT NULL)::INT AS imputed
FROM production_rows p, fills f
