SELECT record_id, question, choices[1] AS option_a, choices[2] AS option_b, choices[3] AS option_c,
       choices[4] AS option_d, choices[5] AS option_e,
       list_position(['A', 'B', 'C', 'D', 'E'], answers[1]) - 1 AS label
FROM bench_records WHERE task = 'choice' AND question <> '' AND len(choices) > 0
