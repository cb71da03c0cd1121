-- top_volume_by_day: the expected result, stated in DuckDB SQL over the raw input tables.
WITH totals AS (
    SELECT CAST(timezone('America/New_York', ts) AS DATE) AS date, ticker, sum(volume)::BIGINT AS volume
    FROM stored_bars
    WHERE asset_type = 'stock' AND adjustment = 'UNADJUSTED' AND timeframe = '1day' AND volume IS NOT NULL
    GROUP BY ALL
)
SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY volume DESC, ticker COLLATE "C") AS INTEGER) AS rank, ticker, volume
FROM totals QUALIFY rank <= 5
