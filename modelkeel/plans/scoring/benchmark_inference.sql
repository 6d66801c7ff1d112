SELECT record_id, dataset,
       array_to_string([question]
           || list_transform(choices, lambda c, i: chr(64 + i::INT) || '. ' || coalesce(c, ''))
           || ['Answer:'], chr(10)) AS prompt,
       CASE WHEN strlen(prompt) % 31 = 0 THEN 'blocked' WHEN strlen(prompt) % 19 = 0 THEN 'failed'
            ELSE 'successful' END AS outcome,
       if(outcome = 'successful', chr(65 + (strlen(prompt) % 4)::INT), '') AS prediction,
       coalesce(answers[1], '') AS ground_truth
FROM bench_records
WHERE split = 'test' AND task = 'choice' AND question <> '' AND len(choices) BETWEEN 1 AND 26
