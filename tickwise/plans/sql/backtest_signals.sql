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
, trades AS (
  SELECT *, last_value(CASE position WHEN 'buy' THEN true WHEN 'sell' THEN false END IGNORE NULLS) OVER w AS holds,
         lead(last_close) OVER (PARTITION BY symbol ORDER BY batch_id) AS next_close
  FROM positioned WINDOW w AS (PARTITION BY symbol ORDER BY batch_id ROWS UNBOUNDED PRECEDING)
), steps AS (
  SELECT *, coalesce(holds, false) AS holding,
         coalesce(lag(holds) OVER (PARTITION BY symbol ORDER BY batch_id), false) AS held,
         last_close > 0 AND isfinite(last_close) AS sound
  FROM trades
)
SELECT symbol, count(*) AS signals, count(*) FILTER (holding AND NOT held) AS buys,
       count(*) FILTER (held AND NOT holding) AS sells,
       CASE WHEN bool_and(coalesce(sound, false)) THEN coalesce(product(next_close / last_close) FILTER (holding), 1.0) END AS growth,
       CASE WHEN bool_and(coalesce(sound, false)) THEN arg_max(last_close, batch_id) / arg_min(last_close, batch_id) END AS buy_and_hold_growth
FROM steps GROUP BY symbol
