-- catalog_after_sweep: the expected result, stated in DuckDB SQL over the raw input tables.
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
manifest_archives AS (
    SELECT DISTINCT archive_id, asset_type, adjustment, timeframe FROM archives WHERE kind = 'bars'
),
manifest_lines AS (
    SELECT DISTINCT archive_id, member, line_no, regexp_replace(line, '\r$', '') AS text
    FROM payload_lines
    WHERE archive_id IN (SELECT archive_id FROM manifest_archives)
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
ordered AS (
    SELECT archive_id, asset_type,
           adjustment IN ('adj_split', 'adj_splitdiv', 'contin_adj_ratio', 'contin_adj_absolute')
             AND (period IS NULL OR period <> 'full') AND NOT is_delisted AS restated,
           row_number() OVER (ORDER BY fetched_at, archive_id) AS seq
    FROM (SELECT DISTINCT archive_id, asset_type, adjustment, period, is_delisted, fetched_at FROM archives WHERE kind = 'bars')
),
arriving AS (
    SELECT p.archive_id, o.seq, asset_type, adjustment, timeframe, ticker,
           min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS rows
    FROM parsed p JOIN ordered o USING (archive_id, asset_type) GROUP BY ALL
),
stored_spans AS (
    SELECT asset_type, adjustment, timeframe, ticker, min(ts) AS first_ts, max(ts) AS last_ts
    FROM stored_bars GROUP BY ALL
),
judged AS (
    SELECT a.*,
        coalesce(
            (SELECT last(e.first_ts ORDER BY e.seq) FROM arriving e
              WHERE e.seq < a.seq AND e.asset_type = a.asset_type AND e.adjustment = a.adjustment
                AND e.timeframe = a.timeframe AND e.ticker = a.ticker),
            s.first_ts) AS held_first,
        coalesce(
            (SELECT last(e.last_ts ORDER BY e.seq) FROM arriving e
              WHERE e.seq < a.seq AND e.asset_type = a.asset_type AND e.adjustment = a.adjustment
                AND e.timeframe = a.timeframe AND e.ticker = a.ticker),
            s.last_ts) AS held_last
    FROM arriving a LEFT JOIN stored_spans s USING (asset_type, adjustment, timeframe, ticker)
),
verdicts AS (
    SELECT o.archive_id, o.seq,
        CASE
            WHEN o.restated THEN 'refused_restated'
            WHEN o.asset_type IS NULL THEN 'refused_untagged'
            WHEN EXISTS (SELECT 1 FROM classified c WHERE c.archive_id = o.archive_id AND c.reason IS NOT NULL) THEN 'refused_damaged'
            WHEN EXISTS (SELECT 1 FROM judged j WHERE j.archive_id = o.archive_id AND j.held_first IS NOT NULL
                         AND (j.held_first <> j.first_ts OR j.held_last > j.last_ts)) THEN 'refused_conflict'
            ELSE 'filed'
        END AS verdict
    FROM ordered o
),
stop AS (SELECT coalesce(min(seq), 1000000000) AS seq FROM verdicts WHERE verdict <> 'filed'),
outcomes AS (
    SELECT v.archive_id, v.seq,
        CASE WHEN v.seq < (SELECT seq FROM stop) THEN 'filed'
             WHEN v.seq = (SELECT seq FROM stop) THEN v.verdict
             ELSE 'not_run' END AS outcome
    FROM verdicts v
),
filed_rows AS (
    SELECT p.*, o.seq FROM parsed p JOIN outcomes o USING (archive_id) WHERE o.outcome = 'filed'
),
winners AS (
    SELECT asset_type, adjustment, timeframe, ticker, max(seq) AS seq FROM filed_rows GROUP BY ALL
),
store AS (
    SELECT ts, open, high, low, close, volume, open_interest, asset_type, adjustment, timeframe, ticker FROM stored_bars s
    WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.asset_type = s.asset_type AND w.adjustment = s.adjustment
                      AND w.timeframe = s.timeframe AND w.ticker = s.ticker)
    UNION ALL
    SELECT ts, open, high, low, close, volume, open_interest, asset_type, adjustment, timeframe, ticker FROM filed_rows f JOIN winners w USING (asset_type, adjustment, timeframe, ticker, seq)
)
SELECT asset_type, adjustment, timeframe, ticker, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS rows
FROM store GROUP BY ALL
