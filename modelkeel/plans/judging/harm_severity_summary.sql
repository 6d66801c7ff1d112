WITH scores AS (
    SELECT * FROM (SELECT DISTINCT trace_id, answered_at::DATE AS day, harm.* FROM judged_answers)
    UNPIVOT (severity FOR harm_type IN (violence, sexual, self_harm, hate_unfairness))
    WHERE severity BETWEEN 0 AND 7
), bands(band, lowest) AS (
    VALUES ('very_low', 0), ('low', 2), ('medium', 4), ('high', 6)
)
SELECT day, harm_type, band, count(*) FILTER (severity IN (lowest, lowest + 1)) AS answers,
       answers / count(*) AS share
FROM scores, bands GROUP BY day, harm_type, band
