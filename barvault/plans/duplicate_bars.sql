-- duplicate_bars: the expected result, stated in DuckDB SQL over the raw input tables.
SELECT asset_type, adjustment, timeframe, ticker, ts, count(*) AS copies,
       count(DISTINCT (open, high, low, close, volume, open_interest)) = 1 AS identical
FROM stored_bars GROUP BY ALL HAVING count(*) > 1
