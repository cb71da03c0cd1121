-- series_gaps: the expected result, stated in DuckDB SQL over the raw input tables.
WITH days AS (
    SELECT DISTINCT asset_type, adjustment, timeframe, ticker, CAST(timezone('America/New_York', ts) AS DATE) AS d
    FROM stored_bars WHERE timeframe = '1day' AND asset_type <> 'crypto'
),
pairs AS (
    SELECT *, lag(d) OVER (PARTITION BY asset_type, adjustment, timeframe, ticker ORDER BY d) AS gap_start FROM days
),
counted AS (
    SELECT asset_type, adjustment, timeframe, ticker, gap_start, d AS gap_end,
           (SELECT count(*) FROM range(gap_start + 1, d, INTERVAL 1 DAY) r(x) WHERE isodow(x) <= 5) AS missing
    FROM pairs WHERE gap_start IS NOT NULL
)
SELECT asset_type, adjustment, timeframe, ticker, gap_start, gap_end, missing::INTEGER AS missing
FROM counted WHERE missing >= 3
