-- uses: parsed_results
WITH candidates AS (
    SELECT result_id, if(prediction = '', '', '0') AS fallback,
           list_transform(
               regexp_extract_all(prediction, '-?[0-9.,[:space:]]*[0-9][0-9.,[:space:]]*'),
               lambda run: string_split(trim(replace(rtrim(
                   regexp_replace(run, '^[[:space:]]+|[[:space:]]+$', '', 'g'), '.'), ' ', ','), ','),
                   ',')) AS runs,
           list_transform(runs, lambda parts: if(
               len(list_filter(parts[2:], lambda p: length(p) <> 3)) = 0,
               [array_to_string(parts, '')], parts)) AS numbers
    FROM parsed_results WHERE kind = 'text' AND dataset = 'word_sums'
)
SELECT result_id, coalesce(numbers[1][1], fallback) AS first_number,
       coalesce(numbers[-1][-1], fallback) AS last_number
FROM candidates
