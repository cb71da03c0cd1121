-- attribute_listing: the expected result, stated in DuckDB SQL over the raw input tables.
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
holders AS (SELECT DISTINCT * FROM listing)
SELECT s.ts, s.open, s.high, s.low, s.close, s.volume, s.open_interest, s.asset_type, s.adjustment,
       s.timeframe, s.ticker, h.full_name, h.start_date, h.end_date, h.is_delisted
FROM stored_bars s LEFT JOIN holders h
  ON h.asset_type = s.asset_type AND h.ticker = regexp_replace(s.ticker, '-DELISTED$', '')
 AND CAST(timezone('America/New_York', s.ts) AS DATE) BETWEEN h.start_date AND h.end_date
