SELECT o.event_id, o.user_id, o.ts, v.ts AS view_ts, v.value AS view_value,
       c.ts AS click_ts, c.value AS click_value
FROM events o
LEFT JOIN LATERAL (
    SELECT ts, value FROM events e
    WHERE event_type = 'view' AND e.user_id = o.user_id
      AND e.ts BETWEEN o.ts - INTERVAL 168 HOURS AND o.ts
    ORDER BY ts DESC, event_id DESC, value DESC NULLS LAST LIMIT 1
) v ON true
LEFT JOIN LATERAL (
    SELECT ts, value FROM events e
    WHERE event_type = 'click' AND e.user_id = o.user_id
      AND e.ts BETWEEN o.ts - INTERVAL 168 HOURS AND o.ts
    ORDER BY ts DESC, event_id DESC, value DESC NULLS LAST LIMIT 1
) c ON true
WHERE o.event_type = 'purchase'
