WITH kept AS (
  SELECT symbol, seq, "timestamp", open, high, low, close, volume, coalesce(adj_close, close) AS adj_close
  FROM bar_history
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY seq) - 1 AS position FROM kept
), batches AS (
  SELECT symbol, position // 5 AS batch_id, count(*) AS bar_count,
         sum(open::DECIMAL(18,6))::DOUBLE / count(*) AS mean_open, sum(high::DECIMAL(18,6))::DOUBLE / count(*) AS mean_high,
         sum(low::DECIMAL(18,6))::DOUBLE / count(*) AS mean_low, sum(close::DECIMAL(18,6))::DOUBLE / count(*) AS mean_close,
         CAST(sum(volume) // count(*) AS BIGINT) AS mean_volume,
         arg_max("timestamp", position) AS last_timestamp, arg_max(adj_close, position) AS last_close
  FROM ranked GROUP BY ALL
)
SELECT symbol, batch_id, bar_count FROM batches
