-- date_range: the expected result, stated in DuckDB SQL over the raw input tables.
SELECT ts, open, high, low, close, volume, open_interest, asset_type, adjustment, timeframe, ticker FROM stored_bars
WHERE ts >= timezone('America/New_York', TIMESTAMP '2024-03-08 00:00:00')
  AND ts < timezone('America/New_York', TIMESTAMP '2024-03-12 00:00:00')
