-- One row per distinct judged answer and metric; the rating is null where the judge gave none.
WITH numbers AS (
    SELECT trace_id, index_id, question,
           try_cast(regexp_extract(string_split(replies.retrieval, '# Result')[-1], '[0-9]+')
                    AS INTEGER) AS score,
           unnest(['groundedness', 'relevance', 'fluency', 'coherence', 'similarity']) AS metric,
           try_cast(regexp_extract(unnest(
               [replies.groundedness, replies.relevance, replies.fluency, replies.coherence,
                replies.similarity]), '[0-9]+') AS INTEGER) AS rating
    FROM (SELECT DISTINCT * FROM judged_answers)
)
SELECT * REPLACE (if(score BETWEEN 1 AND 5, score, NULL) AS score,
                  if(rating BETWEEN 1 AND 5, rating, NULL) AS rating)
FROM numbers
