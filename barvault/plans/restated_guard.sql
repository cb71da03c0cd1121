-- restated_guard: the expected result, stated in DuckDB SQL over the raw input tables.
SELECT DISTINCT archive_id, adjustment, period FROM archives
WHERE kind = 'bars'
  AND adjustment IN ('adj_split', 'adj_splitdiv', 'contin_adj_ratio', 'contin_adj_absolute')
  AND (period IS NULL OR period <> 'full')
  AND NOT is_delisted
