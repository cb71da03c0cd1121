-- held_spans: the expected result, stated in DuckDB SQL over the raw input tables.
WITH bar_archives AS (
    SELECT DISTINCT archive_id, asset_type, adjustment, timeframe FROM archives WHERE kind = 'bars'
),
manifest_lines AS (
    SELECT DISTINCT archive_id, member, line_no, regexp_replace(line, '\r$', '') AS text
    FROM payload_lines
    WHERE archive_id IN (SELECT archive_id FROM bar_archives)
      AND NOT starts_with(member, '_') AND NOT starts_with(member, '._') AND ends_with(member, '.txt')
),
manifest AS (
    SELECT archive_id, ticker, list_sort(list(member)) AS files,
           sum(CASE WHEN content_lines = 0 THEN 1 ELSE 0 END)::BIGINT AS empty_files,
           sum(content_lines)::BIGINT AS lines
    FROM (
        SELECT archive_id, member,
               CASE WHEN instr(member, '_') > 1 THEN split_part(member, '_', 1) END AS ticker,
               sum(CASE WHEN text IS NOT NULL AND text <> '' THEN 1 ELSE 0 END) AS content_lines
        FROM manifest_lines GROUP BY archive_id, member
    ) GROUP BY archive_id, ticker
),
held AS (
    SELECT asset_type, adjustment, timeframe, ticker, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS rows
    FROM stored_bars GROUP BY ALL
),
named AS (
    SELECT m.archive_id, b.asset_type, b.adjustment, b.timeframe, m.ticker
    FROM manifest m JOIN bar_archives b USING (archive_id)
)
SELECT n.archive_id, n.asset_type, n.adjustment, n.timeframe, n.ticker, h.first_ts, h.last_ts, h.rows
FROM named n JOIN held h USING (asset_type, adjustment, timeframe, ticker)
