WITH tagged AS (
    SELECT record_id, split, regexp_extract_all(question, '[^[:space:]]+') AS words,
           regexp_extract_all(answers[1], '[^[:space:]]+') AS tags,
           coalesce(len(words) = len(tags) AND len(words) > 0, false) AS is_aligned
    FROM bench_records WHERE task = 'ner'
)
SELECT record_id, split, is_aligned, (start // 16)::INT AS window_no,
       if(is_aligned, list_resize(words[start + 1:], 16, '<pad>'), NULL) AS tokens,
       if(is_aligned, list_resize(tags[start + 1:], 16, '<pad>'), NULL) AS labels
FROM (SELECT *, unnest(range(0, if(is_aligned, len(words), 1), 16)) AS start FROM tagged)
