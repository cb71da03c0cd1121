-- bars_summary: the expected result, stated in DuckDB SQL over the raw input tables.
SELECT min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS rows FROM stored_bars
