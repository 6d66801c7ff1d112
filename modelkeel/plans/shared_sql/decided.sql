-- Distinct production rows with both a label and a prediction.
SELECT DISTINCT *, (label <> prediction)::INT AS wrong FROM production_rows
WHERE label IS NOT NULL AND prediction IS NOT NULL
