-- continuous_futures_unadjusted: the expected result, stated in DuckDB SQL over the raw input tables.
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
)
SELECT c.ts, c.open, c.high, c.low, c.close, c.volume, c.open_interest, c.asset_type, 'contin_UNadj' AS adjustment,
       c.timeframe, s.root AS ticker, c.ticker AS contract
FROM contracts c JOIN sched s ON c.ticker = s.contract AND c.day >= s.start_date AND (s.end_date IS NULL OR c.day <= s.end_date)
