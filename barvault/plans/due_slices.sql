-- due_slices: the expected result, stated in DuckDB SQL over the raw input tables.
WITH a AS (SELECT DISTINCT archive_id, kind, asset_type, adjustment, timeframe, letter, is_delisted FROM archives),
newest AS (
    SELECT a.archive_id,
        (SELECT max(s.ts) FROM stored_bars s
          WHERE a.kind = 'bars' AND s.asset_type = a.asset_type AND s.adjustment = a.adjustment
            AND s.timeframe = a.timeframe AND (a.letter IS NULL OR starts_with(s.ticker, a.letter))) AS newest_ts
    FROM a
)
SELECT a.archive_id,
    CASE
        WHEN a.kind <> 'bars' OR a.is_delisted THEN 'due'
        WHEN n.newest_ts IS NULL THEN 'missing'
        WHEN CAST(timezone('America/New_York', n.newest_ts) AS DATE) >= u.last_update THEN 'current'
        ELSE 'stale'
    END AS status,
    CASE WHEN a.kind = 'bars' THEN n.newest_ts END AS newest_ts
FROM a JOIN newest n USING (archive_id) LEFT JOIN source_updates u ON u.asset_type = a.asset_type
