-- timeframe_consistency: the expected result, stated in DuckDB SQL over the raw input tables.
WITH stored AS (
    SELECT asset_type, adjustment, ticker, CAST(timezone(CASE WHEN asset_type = 'crypto' THEN 'UTC' ELSE 'America/New_York' END, ts) AS DATE) AS date,
           max((close, high, low, volume)) AS s
    FROM stored_bars WHERE timeframe = '1day' GROUP BY ALL
),
rebuilt AS (
    SELECT asset_type, adjustment, ticker, CAST(timezone(CASE WHEN asset_type = 'crypto' THEN 'UTC' ELSE 'America/New_York' END, ts) AS DATE) AS date,
           first(open ORDER BY ts, open) AS open, max(high) AS high, min(low) AS low,
           last(close ORDER BY ts, close) AS close, sum(volume)::BIGINT AS volume,
           last(open_interest ORDER BY ts, open_interest NULLS FIRST) AS open_interest
    FROM stored_bars WHERE timeframe = '1min' GROUP BY ALL
)
SELECT asset_type, adjustment, ticker, date, s[1] AS stored_close, r.close AS rebuilt_close,
       s[4] AS stored_volume, r.volume AS rebuilt_volume,
       abs(s[2] - r.high) <= 1e-9 * greatest(abs(s[2]), abs(r.high))
       AND abs(s[3] - r.low) <= 1e-9 * greatest(abs(s[3]), abs(r.low))
       AND abs(s[1] - r.close) <= 1e-9 * greatest(abs(s[1]), abs(r.close))
       AND s[4] IS NOT DISTINCT FROM r.volume AS match
FROM stored JOIN rebuilt r USING (asset_type, adjustment, ticker, date)
