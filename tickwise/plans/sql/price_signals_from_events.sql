WITH bars AS (
  SELECT 'u' || CAST(user_id AS VARCHAR) AS symbol, min(event_id) AS seq,
         CAST(CAST(ts AS DATE) AS VARCHAR) AS "timestamp",
         arg_min(value, (event_id, ts)) AS open, max(value) AS high, min(value) AS low,
         arg_max(value, (event_id, ts)) AS close,
         CAST(coalesce(sum(TRY_CAST(json_extract_string(props, '$.k') AS BIGINT)), 0) AS BIGINT) AS volume,
         arg_max(value, (event_id, ts)) / 2 AS adj_close
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL
  GROUP BY user_id, CAST(ts AS DATE)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY seq) - 1 AS position FROM bars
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
SELECT symbol, batch_id, last_timestamp, last_close, mean_volume, statistic, delta_percentage, position FROM positioned
