-- regular_hours: the expected result, stated in DuckDB SQL over the raw input tables.
SELECT ts, open, high, low, close, volume, open_interest, asset_type, adjustment, timeframe, ticker FROM stored_bars
WHERE asset_type IN ('stock', 'etf', 'index')
  AND CAST(timezone('America/New_York', ts) AS TIME) >= TIME '09:30:00' AND CAST(timezone('America/New_York', ts) AS TIME) < TIME '16:00:00'
