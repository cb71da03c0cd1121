-- asof_index_join: the expected result, stated in DuckDB SQL over the raw input tables.
WITH idx_name AS (
    SELECT ticker FROM stored_bars WHERE asset_type = 'index' AND timeframe = '1min'
    GROUP BY ticker ORDER BY count(*) DESC, ticker COLLATE "C" LIMIT 1
),
idx AS (
    SELECT ts, max(close) AS index_close FROM stored_bars
    WHERE asset_type = 'index' AND timeframe = '1min' AND ticker = (SELECT ticker FROM idx_name)
    GROUP BY ts
),
stocks AS (SELECT * FROM stored_bars WHERE asset_type = 'stock' AND timeframe = '1min')
SELECT s.ts, s.open, s.high, s.low, s.close, s.volume, s.open_interest, s.asset_type, s.adjustment, s.timeframe,
       s.ticker, (SELECT ticker FROM idx_name) AS index_ticker, i.index_close
FROM stocks s ASOF LEFT JOIN idx i ON s.ts >= i.ts
