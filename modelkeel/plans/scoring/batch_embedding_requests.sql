SELECT batch_no, count(*)::INT AS batch_size, list(text_id ORDER BY text_id) AS text_ids,
       list(content ORDER BY text_id) AS inputs
FROM (SELECT *, (row_number() OVER (ORDER BY text_id) - 1) // 16 AS batch_no
      FROM eval_vectors WHERE kind = 'passage' AND content <> '')
GROUP BY batch_no
