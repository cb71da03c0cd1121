-- reused_symbol_groups: the expected result, stated in DuckDB SQL over the raw input tables.
WITH listing_text AS (
    SELECT DISTINCT asset_type, line_no, regexp_replace(line, '\r$', '') AS text FROM listing_lines
),
listing_rows AS (
    SELECT asset_type, line_no, string_split(text, ',') AS f, len(string_split(text, ',')) AS n
    FROM listing_text
    WHERE trim(text) <> '' AND lower(trim(split_part(text, ',', 1))) <> 'ticker'
),
listing_parsed AS (
    SELECT asset_type, line_no,
           regexp_replace(f[1], '-DELISTED$', '') AS ticker,
           CASE WHEN n >= 4 THEN regexp_replace(trim(array_to_string(f[2:n - 2], ',')), '^"(.*)"$', '\1') END AS full_name,
           CASE WHEN regexp_full_match(trim(f[n - 1]), '\d{4}-\d{2}-\d{2}') THEN try_cast(trim(f[n - 1]) AS DATE) END AS start_date,
           CASE WHEN regexp_full_match(trim(f[n]), '\d{4}-\d{2}-\d{2}') THEN try_cast(trim(f[n]) AS DATE) END AS end_date,
           ends_with(f[1], '-DELISTED') AS is_delisted,
           n
    FROM listing_rows
),
valid_types AS (
    SELECT asset_type FROM listing_parsed GROUP BY asset_type
    HAVING bool_and(n >= 4 AND start_date IS NOT NULL AND end_date IS NOT NULL)
),
listing AS (
    SELECT asset_type, ticker, full_name, start_date, end_date, is_delisted
    FROM listing_parsed WHERE asset_type IN (SELECT asset_type FROM valid_types)
),
rows AS (SELECT DISTINCT * FROM listing),
marked AS (
    SELECT *, CASE WHEN max(end_date) OVER (
                    PARTITION BY asset_type, ticker ORDER BY start_date, end_date, is_delisted, full_name COLLATE "C"
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= start_date THEN 0 ELSE 1 END AS fresh
    FROM rows WHERE end_date >= start_date
),
chained AS (
    SELECT *, sum(fresh) OVER (
        PARTITION BY asset_type, ticker ORDER BY start_date, end_date, is_delisted, full_name COLLATE "C"
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain
    FROM marked
)
SELECT asset_type, ticker, full_name, start_date, end_date, is_delisted,
       min(start_date) OVER g AS group_start, CAST(count(*) OVER g AS INTEGER) AS group_size
FROM chained WINDOW g AS (PARTITION BY asset_type, ticker, chain)
UNION ALL
SELECT *, start_date, 1 FROM rows WHERE end_date < start_date
