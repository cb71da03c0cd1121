-- last_bar: the expected result, stated in DuckDB SQL over the raw input tables.
SELECT max(ts) AS last_ts FROM stored_bars WHERE asset_type = 'stock' AND timeframe = '1min' AND starts_with(ticker, 'K')
