WITH boxes AS (
    SELECT *, (bottom_x - top_x) * (bottom_y - top_y) AS area FROM image_boxes
    WHERE label IS NOT NULL AND isfinite(area) AND bottom_x > top_x AND bottom_y > top_y
      AND (source = 'truth' OR source = 'predicted' AND isfinite(score))
), picks AS (
    SELECT p.label, p.box_id, p.score, t.box_id AS picked,
           greatest(least(p.bottom_x, t.bottom_x) - greatest(p.top_x, t.top_x), 0)
               * greatest(least(p.bottom_y, t.bottom_y) - greatest(p.top_y, t.top_y), 0) AS shared,
           round(shared / (p.area + t.area - shared), 9) AS iou
    FROM boxes p LEFT JOIN boxes t
      ON t.source = 'truth' AND t.image_path = p.image_path AND t.label = p.label
    WHERE p.source = 'predicted'
    QUALIFY row_number() OVER (PARTITION BY p.box_id ORDER BY iou DESC, t.box_id) = 1
), judged AS (
    SELECT *, coalesce(iou >= 0.5, false)
           AND row_number() OVER (PARTITION BY picked, iou >= 0.5 ORDER BY score DESC, box_id) = 1
               AS hit
    FROM picks
), curve AS (
    SELECT box_id, hit, max(so_far) OVER (PARTITION BY label ORDER BY score, box_id DESC) AS best
    FROM (SELECT *, avg(hit::INT) OVER (PARTITION BY label ORDER BY score DESC, box_id) AS so_far
          FROM judged)
)
SELECT label, count(*) FILTER (source = 'truth') AS truth_boxes, count(hit) AS predicted_boxes,
       count(*) FILTER (hit) AS true_positives,
       true_positives / nullif(predicted_boxes, 0) AS "precision",
       true_positives / nullif(truth_boxes, 0) AS recall,
       coalesce(sum(best) FILTER (hit), 0) / nullif(truth_boxes, 0) AS average_precision,
       avg(average_precision) OVER () AS mean_average_precision
FROM boxes LEFT JOIN curve USING (box_id) GROUP BY label
