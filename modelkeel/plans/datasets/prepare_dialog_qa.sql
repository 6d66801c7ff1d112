WITH dialogs AS (
    SELECT record_id, context,
           list_filter(turns, lambda t: t.question IS NOT NULL AND t.answer <> 'CANNOTANSWER') AS kept
    FROM bench_records WHERE task = 'dialog'
)
SELECT record_id, kept[-1].question AS question,
       list_append(list_filter(kept[-1].alternatives, lambda a: a <> 'CANNOTANSWER'),
                   kept[-1].answer) AS answers,
       coalesce(array_to_string(list_transform(kept[1:len(kept) - 1],
           lambda t: t.question || chr(10) || t.answer), chr(10)), '') AS history,
       context
FROM dialogs WHERE len(kept) > 0
