-- bar_counts_by_kind: the expected result, stated in DuckDB SQL over the raw input tables.
SELECT asset_type, adjustment, count(*) AS rows, count(DISTINCT ticker) AS tickers FROM stored_bars GROUP BY ALL
