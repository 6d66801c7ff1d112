WITH texts AS (
    SELECT record_id, regexp_extract_all(context, '[^[:space:]]+') AS c,
           regexp_extract_all(answers[1], '[^[:space:]]+') AS a
    FROM bench_records WHERE task = 'qa'
), located AS (
    SELECT *, instr(' ' || array_to_string(c, ' ') || ' ', ' ' || array_to_string(a, ' ') || ' ')
               AS found_at,
           if(found_at > 0, len(regexp_extract_all(array_to_string(c, ' ')[1:found_at - 1], ' ')),
              NULL) AS place
    FROM texts WHERE len(c) > 0
)
SELECT record_id, (start // 256)::INT AS window_no, start::INT AS start_token,
       c[start + 1:start + 384] AS tokens,
       if(place BETWEEN start AND start + 384 - len(a), place - start, NULL)::INT AS answer_start,
       (answer_start + len(a) - 1)::INT AS answer_end
FROM (SELECT *, unnest(range(0, len(c), 256)) AS start FROM located)
WHERE start = 0 OR start - 256 + 384 < len(c)
