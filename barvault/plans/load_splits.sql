-- load_splits: the expected result, stated in DuckDB SQL over the raw input tables.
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
)
SELECT * FROM splits
