-- uses: decided
WITH numbers AS (
    SELECT wrong, unnest(['age', 'income', 'debt_ratio']) AS name,
           unnest([age, income, debt_ratio]) AS x
    FROM decided
), cuts AS (
    SELECT name, quantile_disc(x, [0.25, 0.5, 0.75]) AS cuts FROM numbers WHERE isfinite(x) GROUP BY 1
), texts AS (
    SELECT wrong, unnest(['channel', 'merchant', 'segment']) AS name,
           unnest([channel, merchant, segment]) AS x
    FROM decided
), leaders AS (
    SELECT name, x, '=' || x AS own FROM texts WHERE x IS NOT NULL GROUP BY name, x
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, x) <= 3
), sliced AS (
    SELECT name, wrong,
           if(isfinite(x), 'q' || (1 + len(list_filter(cuts.cuts, lambda c: x > c))), 'missing')
               AS slice
    FROM numbers LEFT JOIN cuts USING (name)
    UNION ALL
    SELECT name, wrong, if(x IS NULL, 'missing', coalesce(own, 'other'))
    FROM texts LEFT JOIN leaders USING (name, x)
)
SELECT name AS feature_name, slice, count(*) AS row_count,
       count(*) / (SELECT count(*) FROM decided) AS share, 1 - avg(wrong) AS accuracy
FROM sliced GROUP BY name, slice
