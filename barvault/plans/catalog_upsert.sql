-- catalog_upsert: the expected result, stated in DuckDB SQL over the raw input tables.
WITH bar_archives AS (
    SELECT DISTINCT archive_id, asset_type, adjustment, timeframe FROM archives WHERE kind = 'bars'
),
member_lines AS (
    SELECT DISTINCT archive_id, member, line_no, regexp_replace(line, '\r$', '') AS text
    FROM payload_lines
    WHERE archive_id IN (SELECT archive_id FROM bar_archives)
      AND NOT starts_with(member, '_') AND NOT starts_with(member, '._')
),
content AS (
    SELECT *, string_split(text, ',') AS f, len(string_split(text, ',')) AS nf
    FROM member_lines WHERE text IS NOT NULL AND text <> ''
),
votes AS (SELECT archive_id, nf, count(*) AS cnt FROM content GROUP BY archive_id, nf),
widths AS (
    SELECT b.archive_id, coalesce(v.width, 6) AS width
    FROM bar_archives b
    LEFT JOIN (SELECT archive_id, first(nf ORDER BY cnt DESC, nf ASC) AS width FROM votes GROUP BY archive_id) v
      USING (archive_id)
),
classified AS (
    SELECT c.*, w.width, b.asset_type, b.adjustment, b.timeframe,
        CASE
            WHEN c.nf <> w.width THEN 'width'
            WHEN NOT regexp_full_match(f[1], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 OR try_strptime(f[1], '%Y-%m-%d %H:%M:%S') IS NULL THEN 'stamp'
            WHEN NOT coalesce(regexp_full_match(f[2], '[+-]?(\d+(\.\d*)?|\.\d+)')
                      AND regexp_full_match(f[3], '[+-]?(\d+(\.\d*)?|\.\d+)')
                      AND regexp_full_match(f[4], '[+-]?(\d+(\.\d*)?|\.\d+)')
                      AND regexp_full_match(f[5], '[+-]?(\d+(\.\d*)?|\.\d+)'), false)
                 OR (w.width >= 6 AND NOT regexp_full_match(f[6], '[+-]?\d+(\.0+)?'))
                 OR (w.width >= 7 AND NOT regexp_full_match(f[7], '[+-]?\d+(\.0+)?')) THEN 'number'
        END AS reason
    FROM content c JOIN widths w USING (archive_id) JOIN bar_archives b USING (archive_id)
),
parsed AS (
    SELECT
        timezone(CASE WHEN asset_type = 'crypto' THEN 'UTC' ELSE 'America/New_York' END,
                 strptime(f[1], '%Y-%m-%d %H:%M:%S')) AS ts,
        CAST(f[2] AS DOUBLE) AS open, CAST(f[3] AS DOUBLE) AS high,
        CAST(f[4] AS DOUBLE) AS low, CAST(f[5] AS DOUBLE) AS close,
        CASE WHEN width >= 6 THEN CAST(CAST(f[6] AS DECIMAL(38, 6)) AS BIGINT) END AS volume,
        CASE WHEN width >= 7 THEN CAST(CAST(f[7] AS DECIMAL(38, 6)) AS BIGINT) END AS open_interest,
        asset_type, adjustment, timeframe,
        CASE WHEN instr(member, '_') > 1 THEN split_part(member, '_', 1) END AS ticker,
        archive_id
    FROM classified
    WHERE reason IS NULL AND asset_type IS NOT NULL
),
held AS (
    SELECT asset_type, adjustment, timeframe, ticker, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS rows
    FROM stored_bars GROUP BY ALL
),
first_archive AS (
    SELECT archive_id FROM archives WHERE kind = 'bars' ORDER BY fetched_at, archive_id LIMIT 1
),
arriving AS (
    SELECT asset_type, adjustment, timeframe, ticker, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS rows
    FROM parsed WHERE archive_id = (SELECT archive_id FROM first_archive) GROUP BY ALL
)
SELECT * FROM held h WHERE NOT EXISTS (
    SELECT 1 FROM arriving a
    WHERE a.asset_type IS NOT DISTINCT FROM h.asset_type AND a.adjustment IS NOT DISTINCT FROM h.adjustment
      AND a.timeframe IS NOT DISTINCT FROM h.timeframe AND a.ticker IS NOT DISTINCT FROM h.ticker)
UNION ALL SELECT * FROM arriving
