-- One row per element of every envelope whose payload is a JSON array of objects.
WITH payloads AS (
    SELECT l.*, try(coalesce(data, decode(content))::JSON) AS payload
    FROM inference_logs l LEFT JOIN stored_files ON dataref = path
), elements AS (
    SELECT *, unnest(payload -> '$[*]') AS e, generate_subscripts(payload -> '$[*]', 1) - 1 AS place
    FROM payloads
    WHERE json_type(payload) = 'ARRAY' AND list_distinct(json_type(payload, '$[*]')) = ['OBJECT']
)
SELECT id, log_type, source, event_time, written_at, correlationid AS envelope_correlationid,
       concat_ws('_', correlationid, place) AS correlationid,
       if(json_type(e, 'amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
          (e ->> 'amount')::DOUBLE, NULL) AS amount,
       if(json_type(e, 'channel') = 'VARCHAR', e ->> 'channel', NULL) AS channel,
       if(json_type(e, 'device') = 'OBJECT', '{' || concat_ws(',',
           if(json_type(e, '$.device.os') = 'VARCHAR', '"os":' || (e -> '$.device.os'), NULL),
           '"version":' || try_cast((e -> '$.device.version')::TEXT AS BIGINT)) || '}', NULL)
           AS device,
       if(json_type(e, 'prediction') = 'VARCHAR', e ->> 'prediction', NULL) AS prediction,
       if(json_type(e, 'score') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
          (e ->> 'score')::DOUBLE, NULL) AS score
FROM elements
