-- session_volume_profile: the expected result, stated in DuckDB SQL over the raw input tables.
WITH bars AS (
    SELECT ticker, CAST(timezone('America/New_York', ts) AS DATE) AS date,
           hour(timezone('America/New_York', ts)) * 60 + minute(timezone('America/New_York', ts)) AS minute, volume
    FROM stored_bars
    WHERE asset_type = 'stock' AND timeframe = '1min' AND adjustment = 'UNADJUSTED' AND volume IS NOT NULL
),
session AS (
    SELECT ticker, date, minute, sum(volume) AS v FROM bars WHERE minute >= 570 AND minute < 960 GROUP BY ALL
),
shares AS (
    SELECT *, sum(v) OVER (PARTITION BY ticker, date) AS day_v FROM session
)
SELECT CAST(minute AS INTEGER) AS minute, avg(v / day_v) AS avg_share, count(*) AS pairs
FROM shares WHERE day_v <> 0 GROUP BY minute
