WITH m AS (
  SELECT topic, "partition", "offset", "timestamp" AS timestamp_sent, key, value,
         CAST(value AS VARCHAR) AS raw_text
  FROM bar_messages WHERE regexp_full_match(topic, '(?i)prices')
), o AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                 THEN decode(value) END AS obj
  FROM m
), f AS (
  SELECT *, json_extract_string(obj, '$.timestamp') AS f_ts, json_extract_string(obj, '$.open') AS f_open,
         json_extract_string(obj, '$.high') AS f_high, json_extract_string(obj, '$.low') AS f_low,
         json_extract_string(obj, '$.close') AS f_close, json_extract_string(obj, '$.volume') AS f_volume,
         json_extract_string(obj, '$.lastClose') AS f_lc
  FROM o
), c AS (
  SELECT *, CASE WHEN value IS NULL THEN 'no value' WHEN obj IS NULL THEN 'bad json'
                 WHEN f_ts IS NULL OR f_open IS NULL OR f_high IS NULL OR f_low IS NULL OR f_close IS NULL
                      OR f_volume IS NULL THEN 'missing field'
                 WHEN key IS NULL THEN 'no key' END AS reason
  FROM f
), decoded AS (
  SELECT topic, "partition", "offset", timestamp_sent,
         NOT regexp_full_match(f_open, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR NOT regexp_full_match(f_high, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR NOT regexp_full_match(f_low, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR NOT regexp_full_match(f_close, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR NOT regexp_full_match(f_volume, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR (f_lc IS NOT NULL AND NOT regexp_full_match(f_lc, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS unread,
         decode(key) AS symbol, f_ts AS "timestamp",
         CASE WHEN regexp_full_match(f_open, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f_open AS DOUBLE) ELSE 0.0 END AS open, CASE WHEN regexp_full_match(f_high, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f_high AS DOUBLE) ELSE 0.0 END AS high, CASE WHEN regexp_full_match(f_low, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f_low AS DOUBLE) ELSE 0.0 END AS low,
         CASE WHEN regexp_full_match(f_close, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f_close AS DOUBLE) ELSE 0.0 END AS close, CASE WHEN regexp_full_match(f_volume, '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f_volume AS BIGINT), TRY_CAST(trunc(TRY_CAST(f_volume AS DOUBLE)) AS BIGINT)) WHEN regexp_full_match(f_volume, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(f_volume AS DOUBLE)) AS BIGINT) ELSE 0 END AS volume,
         CASE WHEN f_lc IS NULL THEN CASE WHEN regexp_full_match(f_close, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f_close AS DOUBLE) ELSE 0.0 END ELSE CASE WHEN regexp_full_match(f_lc, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f_lc AS DOUBLE) ELSE 0.0 END END AS adj_close
  FROM c WHERE reason IS NULL
), clean AS (
  SELECT * FROM decoded WHERE NOT unread
  QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY timestamp_sent DESC, topic DESC, "partition" DESC, "offset" DESC) = 1
), lists AS (
  SELECT *, row_number() OVER (ORDER BY timestamp_sent, topic, "partition", "offset") AS seq
  FROM (SELECT 'raw' AS list, * FROM decoded UNION ALL SELECT 'clean' AS list, * FROM clean)
), dated AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST("timestamp" AS DATE) END AS bar_date
  FROM lists
), weekly AS (
  SELECT list, symbol, CAST(date_trunc('week', bar_date) AS DATE) AS week_start, count(*) AS bar_count,
         sum(open::DECIMAL(18,6))::DOUBLE / count(*) AS mean_open, sum(high::DECIMAL(18,6))::DOUBLE / count(*) AS mean_high, sum(low::DECIMAL(18,6))::DOUBLE / count(*) AS mean_low, sum(close::DECIMAL(18,6))::DOUBLE / count(*) AS mean_close,
         CAST(sum(volume) // count(*) AS BIGINT) AS mean_volume,
         arg_max("timestamp", seq) AS last_timestamp, arg_max(adj_close, seq) AS last_close
  FROM dated WHERE bar_date IS NOT NULL GROUP BY ALL
),
scored AS (
  SELECT *, (mean_volume::DOUBLE * (mean_high + mean_low + mean_open + mean_close)) / 4.0 AS statistic FROM weekly
), prev AS (
  SELECT *, coalesce(lag(statistic) OVER (PARTITION BY list, symbol ORDER BY week_start), 0.0) AS previous FROM scored
), signals AS (
  SELECT *, CASE WHEN mean_volume = 0 THEN CASE WHEN statistic - previous > 0 THEN 'inf'::DOUBLE WHEN statistic - previous < 0 THEN '-inf'::DOUBLE ELSE 'nan'::DOUBLE END ELSE (statistic - previous) / (100 * mean_volume)::DOUBLE END AS delta_percentage FROM prev
), positioned AS (
  SELECT *, CASE WHEN isnan(delta_percentage) THEN 'hold' WHEN delta_percentage >= 0 AND delta_percentage > 0.01::DOUBLE THEN 'sell' WHEN delta_percentage < 0 AND -delta_percentage > 0.01::DOUBLE THEN 'buy' ELSE 'hold' END AS position FROM signals
)
SELECT r.symbol, r.week_start, r.bar_count AS raw_bars, coalesce(c.bar_count, 0) AS clean_bars,
       r.delta_percentage AS raw_delta, c.delta_percentage AS clean_delta, r.position AS raw_position, c.position AS clean_position
FROM positioned r LEFT JOIN positioned c ON c.list = 'clean' AND c.symbol = r.symbol AND c.week_start = r.week_start
WHERE r.list = 'raw' AND r.position IS DISTINCT FROM c.position
