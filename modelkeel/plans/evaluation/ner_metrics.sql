-- uses: parsed_results
WITH sides AS (
    SELECT result_id, model, unnest([true, false]) AS is_truth,
           regexp_extract_all(unnest([answers[1], prediction]), '[^[:space:]]+') AS tags
    FROM parsed_results JOIN bench_records USING (record_id)
    WHERE task = 'ner' AND answers[1] IS NOT NULL
), tokens AS (
    SELECT *, tag[3:] AS kind,
           tag[1] = 'B' OR lag(tag, 1, '') OVER (PARTITION BY result_id, is_truth ORDER BY place)
               NOT IN ('B-' || tag[3:], 'I-' || tag[3:]) AS opens
    FROM (SELECT * EXCLUDE (tags), unnest(tags) AS tag, generate_subscripts(tags, 1) AS place
          FROM sides)
), entities AS (
    SELECT result_id, model, is_truth, kind, start, max(place) AS stop
    FROM (SELECT *, max(place) FILTER (opens)
                        OVER (PARTITION BY result_id, is_truth ORDER BY place) AS start
          FROM tokens WHERE tag[1:2] IN ('B-', 'I-'))
    GROUP BY ALL
), matched AS (
    SELECT model, kind, bool_or(is_truth) AS t, bool_or(NOT is_truth) AS p
    FROM entities GROUP BY result_id, model, kind, start, stop
)
SELECT model, coalesce(kind, '*') AS entity_type, count(*) FILTER (t) AS true_entities,
       count(*) FILTER (p) AS predicted_entities, count(*) FILTER (t AND p) AS correct,
       if(correct = 0, 0, correct / predicted_entities) AS "precision",
       if(correct = 0, 0, correct / true_entities) AS recall,
       if(correct = 0, 0, 2 / (1 / "precision" + 1 / recall)) AS f1
FROM matched GROUP BY model, ROLLUP (kind)
