-- uses: parsed_results
WITH coded AS (
    SELECT result_id, record_id, question, 'def ' || entry_point AS header,
           CASE WHEN contains(reply, '```python')
                    THEN regexp_extract(reply, '(?s)```python(.*?)(```|$)', 1)
                WHEN contains(reply, '```') THEN regexp_extract(reply, '(?s)```(.*?)(```|$)', 1)
                ELSE reply END AS code,
           chr(10) || answers[1] || chr(10) || 'check(' || entry_point || ')' AS test_text
    FROM parsed_results JOIN bench_records USING (record_id)
    WHERE outcome = 'successful' AND task = 'code' AND question IS NOT NULL
)
SELECT result_id, record_id,
       CASE WHEN NOT contains(code, header) OR NOT contains(code, 'return')
                 OR instr(code, 'return') < instr(code, 'def ')
            THEN question || chr(10) || if(regexp_matches(code, '^[[:space:]]'), '', '    ') || code
            ELSE split_part(question, header, 1) || chr(10)
                 || regexp_replace(code, '^[[:space:]]+', '') END AS program,
       test_text
FROM coded WHERE test_text IS NOT NULL
