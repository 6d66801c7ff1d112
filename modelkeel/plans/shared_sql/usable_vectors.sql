-- Rows whose embedding has 32 finite values that are not all zero, with it as doubles.
SELECT *, embedding::DOUBLE[] AS v FROM eval_vectors
WHERE len(embedding) = 32 AND len(list_filter(embedding, lambda x: isfinite(x))) = 32
  AND len(list_filter(embedding, lambda x: x <> 0)) > 0
