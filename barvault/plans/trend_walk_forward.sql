-- trend_walk_forward: the expected result, stated in DuckDB SQL over the raw input tables.
WITH equities AS (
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
    latest_dividends AS (
        SELECT archive_id FROM archives WHERE kind = 'dividends'
        QUALIFY row_number() OVER (PARTITION BY asset_type ORDER BY fetched_at DESC, archive_id DESC) = 1
    ),
    meta_dividends AS (
        SELECT DISTINCT archive_id, member, line_no, regexp_replace(line, '\r$', '') AS text
        FROM metafile_lines
        WHERE archive_id IN (SELECT archive_id FROM latest_dividends)
          AND NOT starts_with(member, '_') AND NOT starts_with(member, '._')
    ),
    dividends AS (
        SELECT regexp_replace(regexp_replace(member, '\.[^.]*$', ''), '_divs$', '') AS ticker,
               CAST(split_part(text, ',', 1) AS DATE) AS date,
               CAST(split_part(text, ',', 2) AS DOUBLE) AS amount
        FROM meta_dividends WHERE trim(text) <> ''
    ),
    split_events AS (SELECT DISTINCT ticker, date, ratio FROM splits),
    div_events AS (SELECT DISTINCT ticker, date, amount FROM dividends),
    bars AS (
        SELECT *, CAST(timezone('America/New_York', ts) AS DATE) AS day
        FROM stored_bars WHERE adjustment = 'UNADJUSTED' AND asset_type IN ('stock', 'etf')
    ),
    series_divs AS (
        SELECT s.asset_type, s.adjustment, s.timeframe, s.ticker, d.date, d.amount,
               (SELECT last(b.close ORDER BY b.ts, b.close) FROM bars b
                 WHERE b.asset_type = s.asset_type AND b.adjustment = s.adjustment AND b.timeframe = s.timeframe
                   AND b.ticker = s.ticker AND b.day < d.date) AS p
        FROM (SELECT DISTINCT asset_type, adjustment, timeframe, ticker FROM bars) s
        JOIN div_events d ON d.ticker = s.ticker
    ),
    div_factors AS (
        SELECT *, CASE WHEN p IS NULL OR p = 0 THEN 1 ELSE 1 - amount / p END AS factor FROM series_divs
    ),
    factored AS (
        SELECT b.*,
            coalesce((SELECT product(e.ratio) FROM split_events e WHERE e.ticker = b.ticker AND e.date > b.day), 1) AS f,
            coalesce((SELECT product(d.factor) FROM div_factors d
                      WHERE d.asset_type = b.asset_type AND d.adjustment = b.adjustment AND d.timeframe = b.timeframe
                        AND d.ticker = b.ticker AND d.date > b.day), 1) AS g
        FROM bars b
    )
    SELECT ts, open * g / f AS open, high * g / f AS high, low * g / f AS low, close * g / f AS close,
           CAST(round(volume * f) AS BIGINT) AS volume, open_interest, asset_type, 'adj_splitdiv' AS adjustment, timeframe, ticker
    FROM factored
),
futures AS (
    WITH latest_contract_dates AS (
        SELECT archive_id FROM archives WHERE kind = 'contract_dates'
        QUALIFY row_number() OVER (PARTITION BY asset_type ORDER BY fetched_at DESC, archive_id DESC) = 1
    ),
    meta_contract_dates AS (
        SELECT DISTINCT archive_id, member, line_no, regexp_replace(line, '\r$', '') AS text
        FROM metafile_lines
        WHERE archive_id IN (SELECT archive_id FROM latest_contract_dates)
          AND NOT starts_with(member, '_') AND NOT starts_with(member, '._')
    ),
    contract_dates AS (
        SELECT regexp_replace(member, '\.[^.]*$', '') AS ticker,
               CAST(split_part(text, ',', 1) AS DATE) AS date,
               split_part(text, ',', 2) AS contract
        FROM meta_contract_dates WHERE trim(text) <> ''
    ),
    rolls AS (SELECT DISTINCT ticker AS root, date AS start_date, contract FROM contract_dates),
    sched AS (
        SELECT r.*, d.end_date FROM rolls r JOIN (
            SELECT root, start_date, CAST(lead(start_date) OVER (PARTITION BY root ORDER BY start_date) - 1 AS DATE) AS end_date
            FROM (SELECT DISTINCT root, start_date FROM rolls)
        ) d USING (root, start_date)
    ),
    contracts AS (
        SELECT *, CAST(timezone('America/New_York', ts) AS DATE) AS day FROM stored_bars
        WHERE asset_type = 'futures' AND adjustment = 'UNADJUSTED' AND timeframe = '1day'
    ),
    closes AS (SELECT ticker, day, last(close ORDER BY ts, close) AS close FROM contracts GROUP BY ticker, day),
    steps AS (
        SELECT root, start_date AS r, contract AS nxt,
               lag(contract) OVER (PARTITION BY root ORDER BY start_date, contract) AS prv
        FROM sched
    ),
    gaps AS (
        SELECT s.root, s.r,
            (SELECT last(p.close ORDER BY p.day) FROM closes p JOIN closes n ON n.day = p.day AND n.ticker = s.nxt
              WHERE p.ticker = s.prv AND p.day < s.r) AS p_close,
            (SELECT last(n.close ORDER BY p.day) FROM closes p JOIN closes n ON n.day = p.day AND n.ticker = s.nxt
              WHERE p.ticker = s.prv AND p.day < s.r) AS n_close
        FROM steps s WHERE s.prv IS NOT NULL
    ),
    roll_steps AS (SELECT root, r, product(coalesce(n_close / nullif(p_close, 0), 1)) AS step FROM gaps GROUP BY root, r),
    adjusted AS (
        SELECT s.*, coalesce((SELECT product(x.step) FROM roll_steps x WHERE x.root = s.root AND x.r > s.start_date),
                             1) AS adj
        FROM sched s
    )
    SELECT c.ts, c.open * a.adj AS open, c.high * a.adj AS high, c.low * a.adj AS low,
           c.close * a.adj AS close, c.volume, c.open_interest, c.asset_type, 'contin_adj_ratio' AS adjustment,
           c.timeframe, a.root AS ticker, c.ticker AS contract
    FROM contracts c JOIN adjusted a ON c.ticker = a.contract AND c.day >= a.start_date AND (a.end_date IS NULL OR c.day <= a.end_date)
),
closes AS (
    SELECT asset_type, ticker, ts, max(close) AS close
    FROM (
        SELECT asset_type, ticker, ts, close FROM equities WHERE timeframe = '1day'
        UNION ALL SELECT asset_type, ticker, ts, close FROM futures
        UNION ALL SELECT asset_type, ticker, ts, close FROM stored_bars
        WHERE adjustment = 'UNADJUSTED' AND timeframe = '1day' AND asset_type IN ('index', 'fx', 'crypto')
    )
    WHERE isfinite(close) AND close > 0 GROUP BY ALL
),
bars AS (
    SELECT *, year(timezone(CASE WHEN asset_type = 'crypto' THEN 'UTC' ELSE 'America/New_York' END, ts)) AS year,
           row_number() OVER (PARTITION BY asset_type, ticker ORDER BY ts) AS n
    FROM closes
),
profits AS (
    SELECT now.asset_type, now.year, l.lookback, sum(sign(prev.close - old.close) * (now.close / prev.close - 1)) AS profit
    FROM range(10, 251, 10) l(lookback)
    JOIN bars now ON true
    JOIN bars prev ON prev.asset_type = now.asset_type AND prev.ticker = now.ticker AND prev.n = now.n - 1
    JOIN bars old ON old.asset_type = now.asset_type AND old.ticker = now.ticker AND old.n = now.n - 1 - l.lookback
    GROUP BY ALL
),
years AS (SELECT DISTINCT asset_type, year FROM profits),
filled AS (
    SELECT y.asset_type, y.year, l.lookback, coalesce(p.profit, 0) AS profit
    FROM years y CROSS JOIN range(10, 251, 10) l(lookback)
    LEFT JOIN profits p ON p.asset_type = y.asset_type AND p.year = y.year AND p.lookback = l.lookback
),
totals AS (
    SELECT f.asset_type, f.year, f.lookback, f.profit, round(sum(e.profit), 9) AS earlier
    FROM filled f JOIN filled e ON e.asset_type = f.asset_type AND e.lookback = f.lookback AND e.year < f.year
    GROUP BY ALL
)
SELECT asset_type, CAST(year AS INTEGER) AS year, CAST(lookback AS INTEGER) AS lookback, profit,
       max(profit) OVER (PARTITION BY asset_type, year) AS best_profit
FROM totals QUALIFY row_number() OVER (PARTITION BY asset_type, year ORDER BY earlier DESC, lookback) = 1
