-- member_tickers: the expected result, stated in DuckDB SQL over the raw input tables.
WITH members AS (
    SELECT DISTINCT archive_id, member FROM payload_lines
    UNION
    SELECT DISTINCT archive_id, member FROM metafile_lines
),
kinds AS (SELECT DISTINCT archive_id, kind FROM archives)
SELECT m.archive_id, m.member, k.kind,
    CASE
        WHEN starts_with(m.member, '_') OR starts_with(m.member, '._') THEN NULL
        WHEN k.kind = 'bars' THEN CASE WHEN instr(m.member, '_') > 1 THEN split_part(m.member, '_', 1) END
        WHEN k.kind = 'dividends' THEN regexp_replace(regexp_replace(m.member, '\.[^.]*$', ''), '_divs$', '')
        WHEN k.kind IS NOT NULL THEN regexp_replace(m.member, '\.[^.]*$', '')
    END AS ticker
FROM members m LEFT JOIN kinds k USING (archive_id)
