-- load_contract_dates: the expected result, stated in DuckDB SQL over the raw input tables.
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
)
SELECT * FROM contract_dates
