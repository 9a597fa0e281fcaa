WITH m AS (
  SELECT "partition", "offset", "timestamp" AS timestamp_sent, key, value FROM stat_messages WHERE topic = 'stats'
), o AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                 THEN decode(value) END AS obj
  FROM m
), f AS (
  SELECT *, json_extract_string(obj, '$.lastTimestamp') AS f_ts, json_extract_string(obj, '$.meanHigh') AS f_h,
         json_extract_string(obj, '$.meanLow') AS f_l, json_extract_string(obj, '$.meanOpen') AS f_o,
         json_extract_string(obj, '$.meanClose') AS f_c, json_extract_string(obj, '$.meanVolume') AS f_v,
         json_extract_string(obj, '$.lastClose') AS f_lc
  FROM o
), c AS (
  SELECT *, CASE WHEN obj IS NULL THEN 'bad json'
                 WHEN f_ts IS NULL OR f_h IS NULL OR f_l IS NULL OR f_o IS NULL OR f_c IS NULL OR f_v IS NULL
                      OR f_lc IS NULL THEN 'missing field'
                 WHEN key IS NULL THEN 'no key' END AS reason
  FROM f
), decoded AS (
  SELECT "partition", "offset", timestamp_sent, decode(key) AS symbol, f_ts AS last_timestamp,
         CASE WHEN regexp_full_match(f_h, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f_h AS DOUBLE) ELSE 0.0 END AS mean_high, CASE WHEN regexp_full_match(f_l, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f_l AS DOUBLE) ELSE 0.0 END AS mean_low, CASE WHEN regexp_full_match(f_o, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f_o AS DOUBLE) ELSE 0.0 END AS mean_open,
         CASE WHEN regexp_full_match(f_c, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f_c AS DOUBLE) ELSE 0.0 END AS mean_close, CASE WHEN regexp_full_match(f_v, '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f_v AS BIGINT), TRY_CAST(trunc(TRY_CAST(f_v AS DOUBLE)) AS BIGINT)) WHEN regexp_full_match(f_v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(f_v AS DOUBLE)) AS BIGINT) ELSE 0 END AS mean_volume, CASE WHEN regexp_full_match(f_lc, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f_lc AS DOUBLE) ELSE 0.0 END AS last_close
  FROM c WHERE reason IS NULL
), ranked_stats AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp_sent, "partition", "offset") - 1 AS rollup_id
  FROM decoded
)
SELECT "partition", "offset", symbol, (mean_volume::DOUBLE * (mean_high + mean_low + mean_open + mean_close)) / 4.0 AS statistic FROM decoded
