WITH documents AS (
    SELECT path[9:] AS source, decode(content) AS text,
           regexp_replace(CASE
               WHEN path LIKE '%.md' THEN regexp_extract(text, '(?m)^# (.*)', 1)
               WHEN path LIKE '%.html' THEN regexp_extract(text, '(?is)<title\b.*?>(.*?)</title>', 1)
               END, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS own_title,
           coalesce(nullif(own_title, ''), string_split(path, '/')[-1]) AS title,
           regexp_extract_all(if(path LIKE '%.html', regexp_replace(regexp_replace(text,
               '(?is)<head\b.*?</head>|<script\b.*?</script>|<style\b.*?</style>', '', 'g'),
               '<[^>]*>', ' ', 'g'), text), '[^[:space:]]+') AS words
    FROM stored_files WHERE regexp_full_match(path, 'docs/v2/.*\.(md|txt|html|py)')
)
SELECT source, (start // 768)::INT AS chunk_no, 'https://docs.example.test/' || source AS url, title,
       title || chr(10) || array_to_string(words[start + 1:start + 768], ' ') AS content,
       least(len(words) - start, 768)::INT AS word_count
FROM (SELECT *, unnest(range(0, len(words), 768)) AS start FROM documents)
