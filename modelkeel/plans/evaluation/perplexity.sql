-- uses: parsed_results
SELECT model, dataset, count(*) AS results, sum(list_count(token_logprobs))::BIGINT AS tokens,
       exp(-sum(list_sum(token_logprobs)) / tokens) AS corpus_perplexity,
       avg(exp(-list_avg(token_logprobs))) AS mean_perplexity
FROM parsed_results WHERE outcome = 'successful' AND list_count(token_logprobs) > 0
GROUP BY model, dataset
