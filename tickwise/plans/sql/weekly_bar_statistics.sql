WITH kept AS (
  SELECT symbol, seq, "timestamp", open, high, low, close, volume, coalesce(adj_close, close) AS adj_close
  FROM bar_history
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
),
dated AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST("timestamp" AS DATE) END AS bar_date
  FROM kept
), weekly AS (
  SELECT symbol, CAST(date_trunc('week', bar_date) AS DATE) AS week_start, count(*) AS bar_count,
         sum(open::DECIMAL(18,6))::DOUBLE / count(*) AS mean_open, sum(high::DECIMAL(18,6))::DOUBLE / count(*) AS mean_high, sum(low::DECIMAL(18,6))::DOUBLE / count(*) AS mean_low, sum(close::DECIMAL(18,6))::DOUBLE / count(*) AS mean_close,
         CAST(sum(volume) // count(*) AS BIGINT) AS mean_volume,
         arg_max("timestamp", seq) AS last_timestamp, arg_max(adj_close, seq) AS last_close
  FROM dated WHERE bar_date IS NOT NULL GROUP BY ALL
)
SELECT * FROM weekly
