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
  SELECT topic, "partition", "offset", timestamp_sent, decode(key) AS symbol, f_ts AS "timestamp",
         CASE WHEN regexp_full_match(f_open, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f_open AS DOUBLE) ELSE 0.0 END AS open, CASE WHEN regexp_full_match(f_high, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f_high AS DOUBLE) ELSE 0.0 END AS high, CASE WHEN regexp_full_match(f_low, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f_low AS DOUBLE) ELSE 0.0 END AS low,
         CASE WHEN regexp_full_match(f_close, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f_close AS DOUBLE) ELSE 0.0 END AS close, CASE WHEN regexp_full_match(f_volume, '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f_volume AS BIGINT), TRY_CAST(trunc(TRY_CAST(f_volume AS DOUBLE)) AS BIGINT)) WHEN regexp_full_match(f_volume, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(f_volume AS DOUBLE)) AS BIGINT) ELSE 0 END AS volume,
         CASE WHEN f_lc IS NULL THEN CASE WHEN regexp_full_match(f_close, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f_close AS DOUBLE) ELSE 0.0 END ELSE CASE WHEN regexp_full_match(f_lc, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f_lc AS DOUBLE) ELSE 0.0 END END AS adj_close
  FROM c WHERE reason IS NULL
)
SELECT symbol, count(*) AS bars, count(DISTINCT "timestamp") AS dates, min("timestamp") AS first_date, max("timestamp") AS last_date, min(timestamp_sent) AS first_sent, max(timestamp_sent) AS last_sent, count(DISTINCT topic) AS topics FROM decoded GROUP BY symbol
