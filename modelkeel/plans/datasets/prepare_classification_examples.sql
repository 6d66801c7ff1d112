WITH passages AS (
    SELECT text_id, split, label, regexp_extract_all(content, '[^[:space:]]+') AS words
    FROM eval_vectors WHERE kind = 'passage' AND split <> '' AND label <> '' AND content <> ''
), classes AS (
    SELECT label, row_number() OVER (ORDER BY label) - 1 AS class_id
    FROM passages WHERE split = 'train' GROUP BY label
)
SELECT text_id, split, label, class_id, (start // 32)::INT AS window_no,
       list_resize(words[start + 1:], 32, '<pad>') AS tokens,
       least(len(words) - start, 32)::INT AS token_count
FROM (SELECT *, unnest(range(0, len(words), 32)) AS start FROM passages)
LEFT JOIN classes USING (label)
