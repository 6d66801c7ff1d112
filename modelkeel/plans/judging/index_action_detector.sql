-- uses: answer_ratings
WITH RECURSIVE actions AS (
    SELECT index_id, metric, count(*) FILTER (rating < 4) AS bad_rows,
           count(*) FILTER (rating < 4 AND score < 4) AS low_rows,
           count(*) FILTER (rating = 5 AND score = 5) AS good_rows,
           list(DISTINCT question) FILTER (rating < 4 AND score < 4) AS questions,
           row_number() OVER (PARTITION BY index_id ORDER BY metric) AS turn
    FROM answer_ratings
    WHERE index_id IS NOT NULL AND question IS NOT NULL AND score IS NOT NULL AND metric IN (
        SELECT metric FROM answer_ratings GROUP BY metric HAVING avg((rating >= 4)::INT) < 0.7)
    GROUP BY index_id, metric HAVING low_rows > 0 AND low_rows >= bad_rows / 2
), decisions(index_id, turn, kept, kept_questions) AS (
    SELECT index_id, turn, true, [questions] FROM actions WHERE turn = 1
    UNION ALL
    SELECT a.index_id, a.turn,
           len(list_filter(kept_questions, lambda k:
               len(list_intersect(k, questions)) / len(list_distinct(k || questions)) > 0.5)) = 0
               AS is_new,
           if(is_new, list_append(kept_questions, questions), kept_questions)
    FROM decisions d JOIN actions a ON a.index_id = d.index_id AND a.turn = d.turn + 1
)
SELECT index_id, metric, bad_rows, low_rows, good_rows, 0.9::DOUBLE AS confidence, kept
FROM actions JOIN decisions USING (index_id, turn)
