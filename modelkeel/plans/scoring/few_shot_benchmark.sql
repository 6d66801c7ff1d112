WITH readable AS (
    SELECT *, concat_ws(chr(10), context, question, 'Answer: ') AS text,
           regexp_extract_all(context, '[^[:space:]]+') AS words
    FROM bench_records WHERE task = 'qa' AND question != '' AND answers[1] != '' AND len(words) > 0
), shots AS (
    SELECT dataset, array_to_string(
               list(text || answers[1] || chr(10) || chr(10) ORDER BY record_id)[:2], '') AS solved
    FROM readable WHERE split = 'train' GROUP BY dataset
), replies AS (
    SELECT record_id, dataset, strlen(concat(solved, text)) % len(words) AS place,
           array_to_string(words[place + 1 : place + 3], ' ') AS prediction, unnest(answers) AS answer
    FROM readable LEFT JOIN shots USING (dataset) WHERE split = 'test'
), pairs AS (
    SELECT *, list_transform([prediction, answer], lambda t: list_filter(
               regexp_extract_all(regexp_replace(lower(t), '[[:punct:]]', '', 'g'), '[^[:space:]]+'),
               lambda w: w NOT IN ('a', 'an', 'the'))) AS sides, sides[1] AS p, sides[2] AS a
    FROM replies WHERE answer IS NOT NULL
), best AS (
    SELECT record_id, dataset, prediction, bool_or(p = a) AS exact_match,
           max(if(p = a, 1, 2 * len(list_filter(p, lambda w, i:
                   len(list_filter(p[1:i], lambda v: v = w)) <= len(list_filter(a, lambda v: v = w))))
               / (len(p) + len(a)))) AS f1
    FROM pairs GROUP BY ALL
)
SELECT *, avg(exact_match::INT) OVER (PARTITION BY dataset) AS dataset_exact_match,
       avg(f1) OVER (PARTITION BY dataset) AS dataset_f1
FROM best
