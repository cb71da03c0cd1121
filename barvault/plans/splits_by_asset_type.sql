-- splits_by_asset_type: the expected result, stated in DuckDB SQL over the raw input tables.
WITH side_archives AS (
    SELECT DISTINCT archive_id, kind, asset_type, fetched_at FROM fresh_archives WHERE kind IN ('splits', 'dividends')
),
side_lines AS (
    SELECT DISTINCT archive_id, kind, asset_type, fetched_at, member, line_no, regexp_replace(line, '\r$', '') AS text
    FROM fresh_lines JOIN side_archives USING (archive_id)
    WHERE NOT starts_with(member, '_') AND NOT starts_with(member, '._')
),
side_rows AS (
    SELECT archive_id, kind, asset_type, fetched_at,
           regexp_replace(regexp_replace(member, '\.[^.]*$', ''), CASE WHEN kind = 'dividends' THEN '_divs$' ELSE '$^' END, '') AS ticker,
           text IS NULL OR trim(text) = '' AS blank,
           CASE WHEN regexp_full_match(split_part(text, ',', 1), '\d{4}-\d{2}-\d{2}') THEN try_cast(split_part(text, ',', 1) AS DATE) END AS date,
           CASE WHEN len(string_split(text, ',')) = 2 THEN try_cast(split_part(text, ',', 2) AS DOUBLE) END AS value
    FROM side_lines
),
sound AS (
    SELECT archive_id, kind, asset_type, fetched_at FROM side_rows GROUP BY ALL
    HAVING bool_and(blank OR (date IS NOT NULL AND value IS NOT NULL))
),
newest AS (
    SELECT archive_id FROM sound
    QUALIFY row_number() OVER (PARTITION BY kind, asset_type ORDER BY fetched_at DESC, archive_id DESC) = 1
)
SELECT asset_type, CASE kind WHEN 'splits' THEN 'split' ELSE 'dividend' END AS action, ticker, date, value
FROM side_rows WHERE NOT blank AND archive_id IN (SELECT archive_id FROM newest)
