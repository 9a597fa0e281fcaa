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
rolled AS (
  SELECT symbol, batch_id // 4 AS rollup_id,
         sum(mean_open::DECIMAL(38,18))::DOUBLE / count(*) AS mean_open, sum(mean_high::DECIMAL(38,18))::DOUBLE / count(*) AS mean_high,
         sum(mean_low::DECIMAL(38,18))::DOUBLE / count(*) AS mean_low, sum(mean_close::DECIMAL(38,18))::DOUBLE / count(*) AS mean_close,
         CAST(sum(mean_volume) // count(*) AS BIGINT) AS mean_volume,
         arg_max(last_timestamp, batch_id) AS last_timestamp, arg_max(last_close, batch_id) AS last_close
  FROM batches GROUP BY ALL
),
scored AS (
  SELECT *, (mean_volume::DOUBLE * (mean_high + mean_low + mean_open + mean_close)) / 4.0 AS statistic FROM rolled
), prev AS (
  SELECT *, coalesce(lag(statistic) OVER (PARTITION BY symbol ORDER BY rollup_id), 0.0) AS previous FROM scored
), signals AS (
  SELECT *, CASE WHEN mean_volume = 0 THEN CASE WHEN statistic - previous > 0 THEN 'inf'::DOUBLE WHEN statistic - previous < 0 THEN '-inf'::DOUBLE ELSE 'nan'::DOUBLE END ELSE (statistic - previous) / (100 * mean_volume)::DOUBLE END AS delta_percentage FROM prev
), positioned AS (
  SELECT *, CASE WHEN isnan(delta_percentage) THEN 'hold' WHEN delta_percentage >= 0 AND delta_percentage > 0.01::DOUBLE THEN 'sell' WHEN delta_percentage < 0 AND -delta_percentage > 0.01::DOUBLE THEN 'buy' ELSE 'hold' END AS position FROM signals
)
SELECT symbol, rollup_id, last_timestamp, last_close, mean_volume, statistic, delta_percentage, position FROM positioned
