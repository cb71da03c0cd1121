-- opening_range_backtest: the expected result, stated in DuckDB SQL over the raw input tables.
WITH RECURSIVE minutes AS (
    SELECT ticker, ts, timezone('America/New_York', ts) AS wall, max(high) AS high, min(low) AS low, max(close) AS close
    FROM stored_bars
    WHERE asset_type = 'stock' AND adjustment = 'UNADJUSTED' AND timeframe = '1min' AND high >= low
      AND least(open, high, low, close) > 0 AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
      AND CAST(timezone('America/New_York', ts) AS TIME) >= '09:30' AND CAST(timezone('America/New_York', ts) AS TIME) < '16:00'
    GROUP BY ALL
),
bars AS (
    SELECT ticker, CAST(wall AS DATE) AS date, ts, close, CAST(wall AS TIME) < '10:00' AS early,
           row_number() OVER (day ORDER BY ts) AS n, count(*) OVER day AS last,
           max(high) FILTER (CAST(wall AS TIME) < '10:00') OVER day AS top,
           min(low) FILTER (CAST(wall AS TIME) < '10:00') OVER day AS bottom,
           min(low) OVER (day ORDER BY ts ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS floor,
           max(high) OVER (day ORDER BY ts ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS ceiling
    FROM minutes WINDOW day AS (PARTITION BY ticker, CAST(wall AS DATE))
),
entries AS (
    SELECT *, CASE WHEN close > top THEN 'long' ELSE 'short' END AS side
    FROM bars WHERE NOT early AND n < last AND (close > top OR close < bottom)
),
-- Each possible entry with the bar that would end it.
ended AS (
    SELECT e.ticker, e.date, e.n, e.side, e.ts AS entry_ts, e.close AS entry_price, min(x.n) AS exit_n
    FROM entries e JOIN bars x ON x.ticker = e.ticker AND x.date = e.date AND x.n > e.n
     AND (x.n = x.last OR (e.side = 'long' AND x.close < x.floor) OR (e.side = 'short' AND x.close > x.ceiling))
    GROUP BY ALL
),
-- A day's first entry, and after each trade the first entry behind its end.
trades AS (
    SELECT 1 AS trade, * FROM ended QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY n) = 1
    UNION ALL
    SELECT t.trade + 1, e.* FROM trades t JOIN ended e ON e.ticker = t.ticker AND e.date = t.date AND e.n > t.exit_n
    QUALIFY row_number() OVER (PARTITION BY e.ticker, e.date ORDER BY e.n) = 1
)
SELECT t.ticker, t.date, t.trade, t.side, t.entry_ts, t.entry_price, x.ts AS exit_ts, x.close AS exit_price,
       CASE WHEN (t.side = 'long' AND x.close < x.floor) OR (t.side = 'short' AND x.close > x.ceiling) THEN 'stop' ELSE 'close' END AS reason,
       (x.close / t.entry_price - 1) * CASE WHEN t.side = 'long' THEN 1 ELSE -1 END AS ret
FROM trades t JOIN bars x ON x.ticker = t.ticker AND x.date = t.date AND x.n = t.exit_n
