-- uses: both_sides
WITH number_cells AS (
    SELECT b, event_time::DATE AS day, unnest(numbers, recursive := true) FROM both_sides
    UNION ALL SELECT 1, NULL, 'tenure', tenure FROM baseline_rows
), text_cells AS (
    SELECT b, event_time::DATE AS day, unnest(texts[1:3], recursive := true) FROM both_sides
    UNION ALL SELECT 0, event_time::DATE, 'tenure', tenure FROM production_rows
), ranges AS (
    SELECT name, min(x) AS low, max(x) AS high FROM number_cells
    WHERE b = 1 AND isfinite(x) GROUP BY ALL
), medians AS (
    SELECT day, name, median(x) AS fill FROM number_cells WHERE isfinite(x) GROUP BY ALL
), modes AS (
    SELECT day, name, x AS fill FROM text_cells WHERE x IS NOT NULL GROUP BY day, name, x
    QUALIFY row_number() OVER (PARTITION BY day, name ORDER BY count(*) DESC, x) = 1
), filled_texts AS (
    SELECT day, name, x, coalesce(x, fill) AS filled,
           if(regexp_full_match(filled, '[+-]?[0-9]+'), try_cast(filled AS INTEGER), NULL) AS number
    FROM text_cells LEFT JOIN modes USING (day, name)
), faults AS (
    SELECT day, name, x IS NULL AS NullValueRate, false AS DataTypeErrorRate,
           NOT isnan(coalesce(x, fill)) AND coalesce(x, fill) NOT BETWEEN low AND high
               AS OutOfBoundsRate
    FROM number_cells LEFT JOIN medians USING (day, name) LEFT JOIN ranges USING (name)
    UNION ALL
    SELECT day, name, x IS NULL, name = 'tenure' AND x IS NOT NULL AND number IS NULL,
           if(name = 'tenure', number NOT BETWEEN low AND high,
              filled IS NOT NULL AND NOT EXISTS (
                  SELECT 1 FROM text_cells k WHERE k.b = 1 AND k.name = f.name AND k.x = f.filled))
    FROM filled_texts f LEFT JOIN ranges USING (name)
), rates AS (
    SELECT day, name, metric_name,
           (200000 * count(*) FILTER (fault) + count(*)) // (2 * count(*)) AS per_100000
    FROM faults UNPIVOT INCLUDE NULLS
        (fault FOR metric_name IN (NullValueRate, DataTypeErrorRate, OutOfBoundsRate))
    GROUP BY ALL
)
SELECT t.day, name AS feature_name, metric_name, t.per_100000 / 100000 AS metric_value,
       s.per_100000 / 100000 AS baseline_value, (s.per_100000 + 2000) / 100000 AS threshold_value,
       t.per_100000 > s.per_100000 + 2000 AS breached
FROM rates s JOIN rates t USING (name, metric_name) WHERE s.day IS NULL AND t.day IS NOT NULL
