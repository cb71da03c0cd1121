-- listing_history: the expected result, stated in DuckDB SQL over the raw input tables.
WITH listing_text AS (
    SELECT DISTINCT asset_type, served_at, line_no, regexp_replace(line, '\r$', '') AS text FROM listing_servings
),
listing_rows AS (
    SELECT asset_type, served_at, line_no, string_split(text, ',') AS f, len(string_split(text, ',')) AS n
    FROM listing_text
    WHERE trim(text) <> '' AND lower(trim(split_part(text, ',', 1))) <> 'ticker'
),
listing_parsed AS (
    SELECT asset_type, served_at, line_no,
           regexp_replace(f[1], '-DELISTED$', '') AS ticker,
           CASE WHEN n >= 4 THEN regexp_replace(trim(array_to_string(f[2:n - 2], ',')), '^"(.*)"$', '\1') END AS full_name,
           CASE WHEN regexp_full_match(trim(f[n - 1]), '\d{4}-\d{2}-\d{2}') THEN try_cast(trim(f[n - 1]) AS DATE) END AS start_date,
           CASE WHEN regexp_full_match(trim(f[n]), '\d{4}-\d{2}-\d{2}') THEN try_cast(trim(f[n]) AS DATE) END AS end_date,
           ends_with(f[1], '-DELISTED') AS is_delisted,
           n
    FROM listing_rows
),
valid_servings AS (
    SELECT asset_type, served_at FROM listing_parsed GROUP BY ALL
    HAVING bool_and(n >= 4 AND start_date IS NOT NULL AND end_date IS NOT NULL)
),
last_valid AS (SELECT asset_type, max(served_at) AS served_at FROM valid_servings GROUP BY asset_type)
SELECT asset_type, ticker, full_name, start_date, end_date, is_delisted, served_at
FROM listing_parsed JOIN last_valid USING (asset_type, served_at)
