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
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "timestamp", line_no) - 1 AS position FROM parsed
), batches AS (
  SELECT symbol, position // 5 AS batch_id, count(*) AS bar_count,
         sum(open::DECIMAL(18,6))::DOUBLE / count(*) AS mean_open, sum(high::DECIMAL(18,6))::DOUBLE / count(*) AS mean_high,
         sum(low::DECIMAL(18,6))::DOUBLE / count(*) AS mean_low, sum(close::DECIMAL(18,6))::DOUBLE / count(*) AS mean_close,
         CAST(sum(volume) // count(*) AS BIGINT) AS mean_volume,
         arg_max("timestamp", position) AS last_timestamp, arg_max(adj_close, position) AS last_close
  FROM ranked GROUP BY ALL
),
scored AS (
  SELECT *, (mean_volume::DOUBLE * (mean_high + mean_low + mean_open + mean_close)) / 4.0 AS statistic FROM batches
), prev AS (
  SELECT *, coalesce(lag(statistic) OVER (PARTITION BY symbol ORDER BY batch_id), 0.0) AS previous FROM scored
), signals AS (
  SELECT *, CASE WHEN mean_volume = 0 THEN CASE WHEN statistic - previous > 0 THEN 'inf'::DOUBLE WHEN statistic - previous < 0 THEN '-inf'::DOUBLE ELSE 'nan'::DOUBLE END ELSE (statistic - previous) / (100 * mean_volume)::DOUBLE END AS delta_percentage FROM prev
), positioned AS (
  SELECT *, CASE WHEN isnan(delta_percentage) THEN 'hold' WHEN delta_percentage >= 0 AND delta_percentage > 0.01::DOUBLE THEN 'sell' WHEN delta_percentage < 0 AND -delta_percentage > 0.01::DOUBLE THEN 'buy' ELSE 'hold' END AS position FROM signals
)
SELECT symbol, batch_id, last_timestamp, last_close, mean_volume, statistic, delta_percentage, position FROM positioned
