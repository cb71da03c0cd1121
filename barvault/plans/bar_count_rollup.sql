-- bar_count_rollup: the expected result, stated in DuckDB SQL over the raw input tables.
SELECT asset_type, adjustment, timeframe,
       CAST(3 - (grouping(asset_type) + grouping(adjustment) + grouping(timeframe)) AS INTEGER) AS level,
       count(*) AS rows, count(DISTINCT ticker) AS tickers
FROM stored_bars GROUP BY ROLLUP (asset_type, adjustment, timeframe)
