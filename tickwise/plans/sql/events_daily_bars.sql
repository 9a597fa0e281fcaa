WITH bars AS (
  SELECT 'u' || CAST(user_id AS VARCHAR) AS symbol, min(event_id) AS seq,
         CAST(CAST(ts AS DATE) AS VARCHAR) AS "timestamp",
         arg_min(value, (event_id, ts)) AS open, max(value) AS high, min(value) AS low,
         arg_max(value, (event_id, ts)) AS close,
         CAST(coalesce(sum(TRY_CAST(json_extract_string(props, '$.k') AS BIGINT)), 0) AS BIGINT) AS volume,
         arg_max(value, (event_id, ts)) / 2 AS adj_close
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL
  GROUP BY user_id, CAST(ts AS DATE)
)
SELECT * FROM bars
