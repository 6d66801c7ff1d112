WITH pairs AS (
    SELECT DISTINCT inference_id, row_id, b.income - p.income AS income_change,
           b.debt_ratio - p.debt_ratio AS debt_ratio_change,
           round(sqrt((income_change / 10000) ^ 2 + (debt_ratio_change / 0.1) ^ 2), 9) AS distance
    FROM production_rows p JOIN baseline_rows b USING (age, gender, segment)
    WHERE p.prediction = 'decline' AND b.prediction = 'approve' AND b.income <= 90000
      AND isfinite(p.income + p.debt_ratio + b.income + b.debt_ratio)
)
SELECT inference_id,
       (row_number() OVER (PARTITION BY inference_id ORDER BY distance, row_id))::INT AS place,
       row_id, distance, income_change, debt_ratio_change
FROM pairs QUALIFY place <= 10
