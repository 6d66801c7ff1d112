-- Training and production rows in one table, with their features as lists of names and values.
SELECT *,
       [{'name': 'age', 'x': age::DOUBLE}, {'name': 'balance', 'x': balance::DOUBLE},
        {'name': 'income', 'x': income}, {'name': 'amount', 'x': amount::DOUBLE},
        {'name': 'debt_ratio', 'x': debt_ratio}, {'name': 'fee', 'x': fee}] AS numbers,
       [{'name': 'channel', 'x': channel}, {'name': 'merchant', 'x': merchant},
        {'name': 'segment', 'x': segment}, {'name': 'is_member', 'x': is_member::VARCHAR}] AS texts,
       len(list_filter(numbers, lambda f: isfinite(f.x))) = 6 AS has_numbers,
       len(list_filter(texts, lambda f: f.x IS NOT NULL)) = 4 AS has_texts
FROM (SELECT 1 AS b, 0 AS t, * EXCLUDE (tenure) FROM baseline_rows
      UNION ALL BY NAME
      SELECT 0 AS b, 1 AS t, * EXCLUDE (tenure) FROM production_rows)
