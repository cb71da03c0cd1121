-- daily_returns: the expected result, stated in DuckDB SQL over the raw input tables.
WITH daily AS (
    SELECT asset_type, adjustment, timeframe, ticker, ts, max(close) AS close
    FROM stored_bars WHERE timeframe = '1day' GROUP BY ALL
),
ordered AS (
    SELECT *, lag(close) OVER w AS prev, row_number() OVER w AS n
    FROM daily WINDOW w AS (PARTITION BY asset_type, adjustment, timeframe, ticker ORDER BY ts)
)
SELECT asset_type, adjustment, timeframe, ticker, CAST(timezone(CASE WHEN asset_type = 'crypto' THEN 'UTC' ELSE 'America/New_York' END, ts) AS DATE) AS date, close,
       CASE WHEN prev <> 0 THEN close / prev - 1 END AS ret
FROM ordered WHERE n > 1
