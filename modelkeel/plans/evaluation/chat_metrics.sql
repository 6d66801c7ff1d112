WITH turns AS (
    SELECT conv_id, turn, role, regexp_extract_all(
               regexp_replace(lower(min(text)), '[[:punct:]]', '', 'g'), '[^[:space:]]+') AS w
    FROM conversations WHERE turn IS NOT NULL AND text IS NOT NULL AND role IN ('user', 'assistant')
    GROUP BY conv_id, turn, role
), truths AS (
    SELECT * FROM turns WHERE role = 'assistant' QUALIFY turn = max(turn) OVER (PARTITION BY conv_id)
), cases AS (
    SELECT t.conv_id, t.turn AS truth_turn, count(h.turn) AS history_turns, t.w AS a,
           coalesce(arg_max(h.w, h.turn) FILTER (h.role = 'user'), []) AS p
    FROM truths t LEFT JOIN turns h ON h.conv_id = t.conv_id AND h.turn < t.turn GROUP BY ALL
)
SELECT conv_id, truth_turn, history_turns, p = a AS exact_match,
       if(p = a, 1, 2 * len(list_filter(p, lambda w, i:
               len(list_filter(p[1:i], lambda v: v = w)) <= len(list_filter(a, lambda v: v = w))))
           / (len(p) + len(a))) AS f1
FROM cases
