-- uses: parsed_results
WITH batches AS (
    SELECT result_id, custom_id, json_extract(body, '$.data[*]') AS entries,
           [if(json_type(t) = 'VARCHAR', t ->> '$', NULL) FOR t IN json_extract(sent, '$.input[*]')]
               AS texts,
           [try_cast(json_extract(e, 'index')::TEXT AS BIGINT) FOR e IN entries] AS indexes,
           CASE WHEN NOT coalesce(lower(status) = 'success' AND json_type(body, 'data') = 'ARRAY',
                                  false) THEN 'failure'
                WHEN list_sort(indexes) = range(len(texts)) THEN 'success'
                ELSE 'mismatch' END AS verdict
    FROM parsed_results WHERE kind = 'embedding'
)
SELECT result_id, place::INT AS position, custom_id, texts[place + 1] AS input_text,
       verdict AS outcome,
       if(verdict = 'success' AND json_type(entry, 'embedding') = 'ARRAY',
          try_cast((entry -> '$.embedding[*]')::TEXT[] AS DOUBLE[]), NULL) AS embedding
FROM (SELECT *, entries[list_position(indexes, place)] AS entry
      FROM (SELECT *, unnest(range(len(texts))) AS place FROM batches))
