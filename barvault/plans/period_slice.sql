-- period_slice: the expected result, stated in DuckDB SQL over the raw input tables.
SELECT ts, open, high, low, close, volume, open_interest, asset_type, adjustment, timeframe, ticker FROM stored_bars
WHERE starts_with(ticker, 'K')
  AND CAST(timezone('America/New_York', ts) AS DATE) BETWEEN DATE '2024-12-30' AND DATE '2024-12-31'
