WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
), counts AS (
    SELECT lang, phrase, size, count(*) AS f
    FROM (
        SELECT lang, size, unnest([
            array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)
        ]) AS phrase
        FROM pieces, range(1, 5) AS sizes(size)
    )
    GROUP BY ALL
), candidates AS (
    SELECT lang, phrase, size, f AS a, string_split(phrase, ' ') AS words
    FROM counts WHERE size > 1 AND f >= 30
), cuts AS (
    SELECT *, array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS tail
    FROM candidates, range(1, 4) AS places(k) WHERE k < size
), scored AS (
    SELECT c.lang, c.phrase, a, x.f AS l, y.f AS r,
           (2000000 * a::HUGEINT // (x.f + y.f))::BIGINT AS score
    FROM cuts c
    JOIN counts x ON x.lang = c.lang AND x.phrase = head
    JOIN counts y ON y.lang = c.lang AND y.phrase = tail
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
), contained AS (
    SELECT lang, array_to_string(words[i : j], ' ') AS phrase, max(a) AS longer
    FROM candidates, range(1, 4) AS firsts(i), range(2, 5) AS lasts(j)
    WHERE i < j AND j <= size AND j - i + 1 < size
    GROUP BY ALL
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
LEFT JOIN contained USING (lang, phrase)
JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang) USING (lang)
WHERE 100 * coalesce(longer, 0) < 80 * a
QUALIFY rank <= 2000
