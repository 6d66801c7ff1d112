-- uses: parsed_results
WITH cases AS (
    SELECT result_id, model, [prediction] || list_filter(answers, lambda a: a IS NOT NULL) AS texts
    FROM parsed_results JOIN bench_records USING (record_id)
    WHERE task = 'translation' AND list_count(answers) > 0
), texts AS (
    -- Text 1 is the prediction.
    SELECT result_id, model, generate_subscripts(texts, 1) AS text_no,
           regexp_extract_all(unnest(texts), '[^[:space:]]+') AS w
    FROM cases
), grams AS (
    SELECT result_id, model, text_no, n, gram, count(*) AS uses
    FROM (SELECT result_id, model, text_no, n,
                 unnest(list_transform(range(1, len(w) - n + 2), lambda i: w[i:i + n - 1])) AS gram
          FROM texts, range(1, 5) orders(n))
    GROUP BY ALL
), precisions AS (
    SELECT model, n, sum(least(said, allowed)) / nullif(sum(said), 0) AS p
    FROM (SELECT model, n, max(if(text_no = 1, uses, 0)) AS said,
                 max(if(text_no > 1, uses, 0)) AS allowed
          FROM grams GROUP BY result_id, model, n, gram)
    GROUP BY ALL
), lengths AS (
    SELECT model, sum(own)::BIGINT AS prediction_length, sum(closest)::BIGINT AS reference_length
    FROM (SELECT p.model, len(p.w) AS own,
                 first(len(a.w) ORDER BY abs(len(a.w) - len(p.w)), len(a.w)) AS closest
          FROM texts p JOIN texts a USING (result_id) WHERE p.text_no = 1 AND a.text_no > 1
          GROUP BY result_id, p.model, own)
    GROUP BY model
), scores AS (
    SELECT *, list_transform([1, 2, 3, 4], lambda n: if(ps[n] > 0, list_product(ps[1:n]) ^ (1 / n)
               * least(1, exp(1 - reference_length / prediction_length)), 0)) AS b
    FROM lengths
    LEFT JOIN (SELECT model, list(p ORDER BY n) AS ps FROM precisions GROUP BY model) USING (model)
)
SELECT * EXCLUDE (ps, b), b[1] AS bleu_1, b[2] AS bleu_2, b[3] AS bleu_3, b[4] AS bleu_4 FROM scores
