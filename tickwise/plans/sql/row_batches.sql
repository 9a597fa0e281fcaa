WITH kept AS (
  SELECT symbol, seq, "timestamp", open, high, low, close, volume, coalesce(adj_close, close) AS adj_close
  FROM bar_history
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
)
SELECT symbol, seq, "timestamp", (row_number() OVER (PARTITION BY symbol ORDER BY seq) - 1) // 5 AS batch_id FROM kept
