-- open_interest_leader: the expected result, stated in DuckDB SQL over the raw input tables.
WITH keyed AS (
    SELECT left(ticker, length(ticker) - 3) AS root, CAST(timezone('America/New_York', ts) AS DATE) AS date, ticker AS contract,
           open_interest, TRY_CAST(right(ticker, 2) AS INTEGER) AS yy,
           instr('FGHJKMNQUVXZ', substr(ticker, length(ticker) - 2, 1)) AS mm
    FROM stored_bars
    WHERE asset_type = 'futures' AND timeframe = '1day' AND open_interest IS NOT NULL
)
SELECT root, date, contract, open_interest FROM keyed
QUALIFY row_number() OVER (PARTITION BY root, date ORDER BY open_interest DESC, yy DESC, mm DESC, contract DESC) = 1
