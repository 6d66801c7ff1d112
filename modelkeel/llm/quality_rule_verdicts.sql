WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT doc_id, source, line, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
           regexp_replace(regexp_replace(lower(line), '[\x20\x09-\x0D[:punct:]]+', '', 'g'),
                          '[0-9]+', '0', 'g') AS bare
    FROM (SELECT doc_id, source, unnest(string_split(body, chr(10))) AS line FROM docs)
), duplicates AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS lines_again
    FROM lines WHERE line_words > 0 GROUP BY doc_id
), removals AS (
    SELECT doc_id, count(*) AS lost_lines, sum(line_words) AS lost_words
    FROM (FROM lines WHERE bare != ''
          QUALIFY count(DISTINCT doc_id) OVER (PARTITION BY source, bare)
                  > greatest(10, least(1000,
                        0.001 * count(DISTINCT doc_id) OVER (PARTITION BY source))))
    GROUP BY doc_id
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS repeated
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place
          FROM (SELECT doc_id, start
                FROM (SELECT doc_id, words, unnest(range(1, len(words) - 3)) AS start FROM docs)
                QUALIFY count(*) OVER (PARTITION BY doc_id, words[start:start + 4]) > 1))
    GROUP BY doc_id
), judged AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           coalesce(lines_again, 0) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           coalesce(lost_lines, 0) AS n_removed_lines, coalesce(lost_words, 0) AS n_removed_words,
           n_removed_words > 0 AND n_words - n_removed_words < greatest(10, n_words / 4) AS depleted
    FROM docs LEFT JOIN duplicates USING (doc_id) LEFT JOIN removals USING (doc_id)
         LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT (base_failed OR depleted) AS kept, n_removed_lines, n_removed_words, depleted
FROM judged
