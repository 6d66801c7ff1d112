-- uses: payload_elements
WITH correlated AS (SELECT * FROM payload_elements WHERE envelope_correlationid IS NOT NULL)
SELECT correlationid, i.id AS input_id, o.id AS output_id, i.amount, i.channel, o.prediction, o.score
FROM correlated i JOIN correlated o USING (correlationid)
WHERE i.log_type = 'model_inputs' AND o.log_type = 'model_outputs'
