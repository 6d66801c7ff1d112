-- uses: parsed_results
WITH trimmed AS (
    SELECT result_id, split_part(regexp_replace(
               if(starts_with(prediction, prompt), prediction[length(prompt) + 1:], prediction),
               '^(Answer:)?(it is)?', ''), chr(10) || chr(10), 1) AS text
    FROM parsed_results WHERE kind = 'text' AND dataset IN ('quiz_general', 'quiz_howto')
)
SELECT result_id,
       trim(regexp_replace(text, '(?s)^[^(]*\(([^)]*)\).*$', '\1'), ' .' || chr(10)) AS cleaned,
       list_position(['A', 'B', 'C', 'D', 'E'], cleaned) - 1 AS label
FROM trimmed
