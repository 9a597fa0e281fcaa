WITH split AS (
  SELECT file_path, line_no, line,
         CASE WHEN position(',' IN line) = 0 THEN [line]
              WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields
  FROM price_lines
), kinds AS (
  SELECT *, len(fields) AS n_fields,
         CASE WHEN split_part(line, ',', 1) = 'Date' THEN 'header'
              WHEN len(fields) >= 7 THEN 'bar' ELSE 'reject' END AS kind,
         regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.csv$', '') AS symbol
  FROM split
),
parsed AS (
  SELECT file_path, line_no, symbol, fields[1] AS "timestamp",
         CASE WHEN regexp_full_match(fields[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fields[2] AS DOUBLE) ELSE 0.0 END AS open, CASE WHEN regexp_full_match(fields[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fields[3] AS DOUBLE) ELSE 0.0 END AS high,
         CASE WHEN regexp_full_match(fields[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fields[4] AS DOUBLE) ELSE 0.0 END AS low, CASE WHEN regexp_full_match(fields[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fields[5] AS DOUBLE) ELSE 0.0 END AS close,
         CASE WHEN regexp_full_match(fields[6], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(fields[6] AS BIGINT), TRY_CAST(trunc(TRY_CAST(fields[6] AS DOUBLE)) AS BIGINT)) WHEN regexp_full_match(fields[6], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(fields[6] AS DOUBLE)) AS BIGINT) ELSE 0 END AS volume, CASE WHEN regexp_full_match(fields[7], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fields[7] AS DOUBLE) ELSE 0.0 END AS adj_close
  FROM kinds WHERE kind = 'bar'
)
, own AS (
  SELECT DISTINCT symbol, TRY_CAST("timestamp" AS DATE) AS day FROM parsed
  WHERE regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST("timestamp" AS DATE) IS NOT NULL
), days AS (
  SELECT day, count(*) AS symbols FROM own GROUP BY day
), spans AS (
  SELECT symbol, min(day) AS first_day, max(day) AS last_day FROM own GROUP BY symbol
)
SELECT symbol, day AS missing_date, symbols FROM spans JOIN days ON day > first_day AND day < last_day
WHERE (symbol, day) NOT IN (SELECT (symbol, day) FROM own)
