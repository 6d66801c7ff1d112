-- uses: parsed_results
WITH pairs AS (
    SELECT result_id, model, dataset,
           list_transform([prediction, answer], lambda t: list_filter(
               regexp_extract_all(regexp_replace(lower(t), '[[:punct:]]', '', 'g'), '[^[:space:]]+'),
               lambda w: w NOT IN ('a', 'an', 'the'))) AS sides, sides[1] AS p, sides[2] AS a
    FROM (SELECT r.*, unnest(answers) AS answer
          FROM parsed_results r JOIN bench_records USING (record_id) WHERE task = 'qa')
    WHERE answer IS NOT NULL
), best AS (
    SELECT model, dataset, max((p = a)::INT) AS is_exact,
           max(if(p = a, 1, 2 * len(list_filter(p, lambda w, i:
                   len(list_filter(p[1:i], lambda v: v = w)) <= len(list_filter(a, lambda v: v = w))))
               / (len(p) + len(a)))) AS best_f1
    FROM pairs GROUP BY result_id, model, dataset
)
SELECT model, dataset, count(*) AS results, avg(is_exact) AS exact_match, avg(best_f1) AS f1
FROM best GROUP BY ALL
