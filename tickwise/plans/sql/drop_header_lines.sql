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
)
SELECT file_path, line_no, line FROM kinds WHERE kind <> 'header'
