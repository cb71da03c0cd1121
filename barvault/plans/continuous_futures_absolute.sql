-- continuous_futures_absolute: the expected result, stated in DuckDB SQL over the raw input tables.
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
roll_steps AS (SELECT root, r, sum(coalesce(n_close - p_close, 0)) AS step FROM gaps GROUP BY root, r),
adjusted AS (
    SELECT s.*, coalesce((SELECT sum(x.step) FROM roll_steps x WHERE x.root = s.root AND x.r > s.start_date),
                         0) AS adj
    FROM sched s
)
SELECT c.ts, c.open + a.adj AS open, c.high + a.adj AS high, c.low + a.adj AS low,
       c.close + a.adj AS close, c.volume, c.open_interest, c.asset_type, 'contin_adj_absolute' AS adjustment,
       c.timeframe, a.root AS ticker, c.ticker AS contract
FROM contracts c JOIN adjusted a ON c.ticker = a.contract AND c.day >= a.start_date AND (a.end_date IS NULL OR c.day <= a.end_date)
