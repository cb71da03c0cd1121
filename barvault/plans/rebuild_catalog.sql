-- rebuild_catalog: the expected result, stated in DuckDB SQL over the raw input tables.
WITH held AS (
    SELECT asset_type, adjustment, timeframe, ticker, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS rows
    FROM stored_bars GROUP BY ALL
)
SELECT * FROM held
