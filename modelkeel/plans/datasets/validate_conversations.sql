WITH chats AS (
    SELECT record_id, split, messages, coalesce(len(messages), 0)::INT AS n
    FROM bench_records WHERE task = 'chat'
), faults AS (
    SELECT record_id, place,
           CASE WHEN coalesce(m.role, '') NOT IN ('system', 'user', 'assistant') THEN 'bad_role'
                WHEN m.content IS NULL THEN 'no_content'
                WHEN m.role <> ['assistant', 'user'][place % 2 + 1] THEN 'wrong_turn' END AS fault
    FROM (SELECT record_id, unnest(messages) AS m, unnest(range(n)) AS place FROM chats)
    WHERE place > 0 AND fault IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY record_id)
), verdicts AS (
    SELECT *, CASE WHEN n = 0 THEN 'empty' WHEN n < 3 THEN 'too_short'
                   WHEN coalesce(messages[1].role, '') <> 'system' THEN 'no_system'
                   WHEN fault IS NOT NULL THEN fault
                   WHEN n % 2 = 0 THEN 'incomplete_pair' END AS reason
    FROM chats LEFT JOIN faults USING (record_id)
)
SELECT record_id, split, n AS message_count, reason IS NULL AS is_valid, reason,
       if(reason = fault, place, NULL)::INT AS fault_index
FROM verdicts
