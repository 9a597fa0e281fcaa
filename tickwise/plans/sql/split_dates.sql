WITH bars AS (
  SELECT symbol, seq, "timestamp", close / coalesce(adj_close, close) AS ratio
  FROM bar_history
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
    AND coalesce(adj_close, close) > 0
), paired AS (
  SELECT *, lag(ratio) OVER (PARTITION BY symbol ORDER BY "timestamp", seq) AS ratio_before FROM bars
)
SELECT symbol, seq, "timestamp", ratio_before, ratio AS ratio_after, ratio_before / ratio AS factor
FROM paired
WHERE ratio_before / ratio BETWEEN 1.8 AND 2.2
