SELECT unnest(['parquet', 'csv', 'tsv', 'jsonl']) AS format, record_id, dataset,
       coalesce(question, '') AS question, coalesce(context, '') AS context
FROM bench_records
