-- uses: parsed_results
SELECT result_id, model, record_id, outcome, prediction,
       if(outcome = 'successful', prompt_tokens, NULL) AS input_tokens,
       if(outcome = 'successful', completion_tokens, NULL) AS output_tokens,
       if(outcome = 'successful', (end_s - start_s) * 1000, NULL) AS time_taken_ms
FROM parsed_results WHERE kind = 'text'
