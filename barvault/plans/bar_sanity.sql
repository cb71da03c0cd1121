-- bar_sanity: the expected result, stated in DuckDB SQL over the raw input tables.
SELECT * FROM (
    SELECT ts, open, high, low, close, volume, open_interest, asset_type, adjustment, timeframe, ticker,
        CASE
            WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'nonpositive_price'
            WHEN high < low THEN 'high_below_low'
            WHEN open > high OR open < low THEN 'open_outside'
            WHEN close > high OR close < low THEN 'close_outside'
            WHEN volume < 0 THEN 'negative_volume'
        END AS rule
    FROM stored_bars
) WHERE rule IS NOT NULL
