-- uses: payload_elements
SELECT id AS envelope_id, correlationid, amount, channel, device
FROM payload_elements
WHERE log_type = 'model_inputs'
  AND written_at >= '2025-02-27 06:00:00' AND written_at < '2025-03-02 18:00:00'
