WITH examples AS (
    SELECT *, dense_rank() OVER (ORDER BY path) <= count(DISTINCT path) OVER () * 8 // 10 AS is_train
    FROM image_boxes JOIN stored_files ON image_path = path
    WHERE source = 'truth' AND label != ''
), fitted AS (
    SELECT list_sort(list(DISTINCT label)) AS labels,
           list_sort(list_distinct(list(license))) AS licenses,
           [avg(top_x) FILTER (isfinite(top_x)), avg(top_y) FILTER (isfinite(top_y)),
            avg(bottom_x) FILTER (isfinite(bottom_x)), avg(bottom_y) FILTER (isfinite(bottom_y))] AS means
    FROM examples WHERE is_train
)
SELECT box_id, image_path, if(is_train, 'train', 'validation') AS subset,
       list_position(labels, label) - 1 AS label_id,
       coalesce(list_position(licenses, license), 0) AS license_code,
       list_transform([top_x, top_y, bottom_x, bottom_y],
                      lambda x, i: if(isfinite(x), x, coalesce(means[i], 0))) AS numbers,
       regexp_extract_all(replace(coalesce(captions, ''), '||', ' '), '[^[:space:]]+') AS tokens
FROM examples, fitted
