-- select_series: the expected result, stated in DuckDB SQL over the raw input tables.
SELECT ts, open, high, low, close, volume, open_interest, asset_type, adjustment, timeframe, ticker FROM stored_bars WHERE asset_type = 'stock' AND timeframe = '1day'
