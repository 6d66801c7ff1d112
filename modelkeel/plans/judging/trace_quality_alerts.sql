-- uses: valid_spans
WITH tops AS (
    SELECT DISTINCT trace_id, span_id, end_time::DATE AS day, try_cast(output AS JSON) AS o
    FROM valid_spans WHERE parent_id IS NULL
), judged AS (
    SELECT day, list_distinct(regexp_extract_all(o ->> 'answer', '[^[:space:]]+')) AS said,
           regexp_extract_all(o ->> 'context', '[^[:space:]]+') AS known,
           if(len(said) > 0 AND json_type(o, 'context') = 'VARCHAR',
              1 + 4 * len(list_intersect(said, known)) // len(said), NULL) AS rating
    FROM tops WHERE json_type(o, 'answer') = 'VARCHAR'
)
SELECT day, count(*) AS answers, count(rating) AS rated, avg((rating >= 4)::INT) AS pass_rate,
       avg(rating) AS average_score, coalesce(pass_rate < 0.7, false) AS breached
FROM judged GROUP BY day
