WITH solutions AS (
    SELECT record_id,
           (answers[1]).replace(chr(10), '').replace('\!', '').replace('\\', '\')
               .replace('tfrac', 'frac').replace('dfrac', 'frac').replace('\left', '')
               .replace('\right', '').replace('^{\circ}', '').replace('^\circ', '').replace('\$', '')
               .split_part('\text{ ', 1).replace('\%', '').replace(' .', ' 0.').replace('{.', '{0.')
               .regexp_replace('^\.', '0.').regexp_replace('(\\sqrt)([^{])', '\1{\2}', 'g')
               .regexp_replace('(\\frac)([^{])($|\{)', '\1{\2}\3', 'g')
               .regexp_replace('(\\frac)([^{])([^{])', '\1{\2}{\3}', 'g') AS solution,
           if(contains(solution, '\boxed'), string_split(solution, '\boxed')[-1], '') AS rest
    FROM bench_records WHERE task = 'math'
), closed AS (
    SELECT *, list_filter(range(2, length(rest) + 1), lambda i:
               length(replace(rest[1:i], '{', '')) = length(replace(rest[1:i], '}', '')))[1] AS stop
    FROM solutions
)
SELECT record_id, solution, if(rest[1] = '{' AND stop > 0, rest[2:stop - 1], NULL) AS answer
FROM closed
