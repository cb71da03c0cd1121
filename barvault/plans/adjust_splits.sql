-- adjust_splits: the expected result, stated in DuckDB SQL over the raw input tables.
WITH latest_splits AS (
    SELECT archive_id FROM archives WHERE kind = 'splits'
    QUALIFY row_number() OVER (PARTITION BY asset_type ORDER BY fetched_at DESC, archive_id DESC) = 1
),
meta_splits AS (
    SELECT DISTINCT archive_id, member, line_no, regexp_replace(line, '\r$', '') AS text
    FROM metafile_lines
    WHERE archive_id IN (SELECT archive_id FROM latest_splits)
      AND NOT starts_with(member, '_') AND NOT starts_with(member, '._')
),
splits AS (
    SELECT regexp_replace(member, '\.[^.]*$', '') AS ticker,
           CAST(split_part(text, ',', 1) AS DATE) AS date,
           CAST(split_part(text, ',', 2) AS DOUBLE) AS ratio
    FROM meta_splits WHERE trim(text) <> ''
),
events AS (SELECT DISTINCT ticker, date, ratio FROM splits),
bars AS (SELECT * FROM stored_bars WHERE adjustment = 'UNADJUSTED' AND asset_type IN ('stock', 'etf')),
factored AS (
    SELECT b.*, coalesce((SELECT product(e.ratio) FROM events e
                          WHERE e.ticker = b.ticker AND e.date > CAST(timezone('America/New_York', b.ts) AS DATE)), 1) AS f
    FROM bars b
)
SELECT ts, open / f AS open, high / f AS high, low / f AS low, close / f AS close,
       CAST(round(volume * f) AS BIGINT) AS volume, open_interest, asset_type, 'adj_split' AS adjustment, timeframe, ticker
FROM factored
