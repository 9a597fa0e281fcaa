WITH m AS (
  SELECT symbol, seq, "timestamp", max("timestamp") OVER (PARTITION BY symbol ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier
  FROM bar_history
)
SELECT * FROM m WHERE "timestamp" < max_earlier
