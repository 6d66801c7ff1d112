SELECT record_id, split,
       [{'role': 'system', 'content': 'Solve this.'}, {'role': 'user', 'content': question},
        {'role': 'assistant',
         'content': len(regexp_extract_all(question, '[^[:space:]]+'))::VARCHAR}] AS messages,
       1 AS teacher_turns
FROM bench_records WHERE task IN ('number', 'math') AND question <> '' AND sha256(question) >= '08'
