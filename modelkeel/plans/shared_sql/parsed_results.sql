-- Scoring results with their prompt, outcome, prediction and token counts.
WITH documents AS (
    SELECT *, try_cast(request AS JSON) AS sent, try_cast(response AS JSON) AS body
    FROM scoring_results
), replies AS (
    SELECT *, body ->> list_filter(
               ['$.choices[0].text', '$.choices[0].message.content', '$[0]."0"', '$.output',
                '$.completion'], lambda path: json_type(body, path) = 'VARCHAR')[1] AS reply
    FROM documents
)
SELECT *,
       CASE WHEN json_type(sent, 'prompt') = 'VARCHAR' THEN sent ->> 'prompt'
            ELSE coalesce(array_to_string(list_transform(
                list_filter(json_extract(sent, '$.messages[*].content'),
                            lambda c: json_type(c) = 'VARCHAR'),
                lambda c: c ->> '$'), ' '), '') END AS prompt,
       CASE WHEN (body ->> '$.error.innererror.code') = 'ResponsibleAIPolicyViolation'
              OR (body ->> '$.choices[0].finish_reason') = 'content_filter' THEN 'blocked'
            WHEN lower(status) = 'success' AND reply IS NOT NULL THEN 'successful'
            ELSE 'failed' END AS outcome,
       if(outcome = 'successful', reply, '') AS prediction,
       try_cast((body -> '$.usage.prompt_tokens')::TEXT AS BIGINT) AS prompt_tokens,
       try_cast((body -> '$.usage.completion_tokens')::TEXT AS BIGINT) AS completion_tokens,
       try_cast((body -> '$.usage.total_tokens')::TEXT AS BIGINT) AS total_tokens,
       try_cast((body -> '$.choices[0].logprobs.token_logprobs[*]')::TEXT[] AS DOUBLE[])
           AS token_logprobs,
       if(json_type(body, '$.choices[0].finish_reason') = 'VARCHAR',
          body ->> '$.choices[0].finish_reason', NULL) AS finish_reason
FROM replies
