-- daily_vwap: the expected result, stated in DuckDB SQL over the raw input tables.
SELECT asset_type, adjustment, timeframe, ticker, CAST(timezone(CASE WHEN asset_type = 'crypto' THEN 'UTC' ELSE 'America/New_York' END, ts) AS DATE) AS date,
       CASE WHEN sum(volume) <> 0 THEN sum((high + low + close) / 3 * volume) / sum(volume) END AS vwap,
       sum(volume)::BIGINT AS volume
FROM stored_bars WHERE timeframe <> '1day' AND volume IS NOT NULL GROUP BY ALL
