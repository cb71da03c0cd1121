-- series_staleness: the expected result, stated in DuckDB SQL over the raw input tables.
WITH newest AS (
    SELECT asset_type, adjustment, timeframe, ticker, max(ts) AS last_ts FROM stored_bars GROUP BY ALL
),
dated AS (
    SELECT n.*, CAST(timezone('America/New_York', n.last_ts) AS DATE) AS last_date, u.last_update
    FROM newest n LEFT JOIN source_updates u USING (asset_type)
)
SELECT asset_type, adjustment, timeframe, ticker, last_ts, last_date, last_update,
       CAST(greatest(last_update - last_date, 0) AS INTEGER) AS days_behind,
       CASE WHEN last_update IS NULL THEN 'unknown' WHEN last_date >= last_update THEN 'current' ELSE 'stale' END AS status
FROM dated
