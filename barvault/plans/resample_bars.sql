-- resample_bars: the expected result, stated in DuckDB SQL over the raw input tables.
WITH keyed AS (
    SELECT *, date_trunc('hour', timezone(CASE WHEN asset_type = 'crypto' THEN 'UTC' ELSE 'America/New_York' END, ts)) AS bucket FROM stored_bars WHERE timeframe IN ('1min', '5min', '30min')
)
SELECT timezone(CASE WHEN asset_type = 'crypto' THEN 'UTC' ELSE 'America/New_York' END, bucket) AS ts,
       open, high, low, close, volume, open_interest, asset_type, adjustment, '1hour' AS timeframe, ticker,
       source_timeframe
FROM (
    SELECT asset_type, adjustment, ticker, timeframe AS source_timeframe, bucket, first(open ORDER BY ts, open) AS open, max(high) AS high, min(low) AS low,
           last(close ORDER BY ts, close) AS close, sum(volume)::BIGINT AS volume,
           last(open_interest ORDER BY ts, open_interest NULLS FIRST) AS open_interest
    FROM keyed GROUP BY asset_type, adjustment, ticker, timeframe, bucket
)
