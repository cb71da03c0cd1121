-- read_bars: the expected result, stated in DuckDB SQL over the raw input tables.
SELECT ts, open, high, low, close, volume, open_interest, asset_type, adjustment, timeframe, ticker FROM stored_bars
WHERE asset_type = 'stock' AND timeframe = '1min' AND ticker IN ('KRVX', 'NOPE')
  AND ts >= timezone('America/New_York', TIMESTAMP '2024-01-08 00:00:00')
  AND ts < timezone('America/New_York', TIMESTAMP '2024-01-13 00:00:00')
  AND CAST(timezone('America/New_York', ts) AS TIME) >= TIME '09:30:00' AND CAST(timezone('America/New_York', ts) AS TIME) < TIME '16:00:00'
