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
),
windows AS (
  SELECT symbol, CAST(DATE '1970-01-05' + INTERVAL (CAST(floor(date_diff('day', DATE '1970-01-05', week_start) / 28) * 28 AS INTEGER)) DAY AS DATE) AS window_start,
         count(*) AS weeks,
         sum(mean_open::DECIMAL(38,18))::DOUBLE / count(*) AS mean_open, sum(mean_high::DECIMAL(38,18))::DOUBLE / count(*) AS mean_high,
         sum(mean_low::DECIMAL(38,18))::DOUBLE / count(*) AS mean_low, sum(mean_close::DECIMAL(38,18))::DOUBLE / count(*) AS mean_close,
         CAST(sum(mean_volume) // count(*) AS BIGINT) AS mean_volume,
         arg_max(last_timestamp, week_start) AS last_timestamp, arg_max(last_close, week_start) AS last_close
  FROM weekly GROUP BY ALL
),
scored AS (
  SELECT *, (mean_volume::DOUBLE * (mean_high + mean_low + mean_open + mean_close)) / 4.0 AS statistic FROM windows
), prev AS (
  SELECT *, coalesce(lag(statistic) OVER (PARTITION BY symbol ORDER BY window_start), 0.0) AS previous FROM scored
), signals AS (
  SELECT *, CASE WHEN mean_volume = 0 THEN CASE WHEN statistic - previous > 0 THEN 'inf'::DOUBLE WHEN statistic - previous < 0 THEN '-inf'::DOUBLE ELSE 'nan'::DOUBLE END ELSE (statistic - previous) / (100 * mean_volume)::DOUBLE END AS delta_percentage FROM prev
), positioned AS (
  SELECT *, CASE WHEN isnan(delta_percentage) THEN 'hold' WHEN delta_percentage >= 0 AND delta_percentage > 0.01::DOUBLE THEN 'sell' WHEN delta_percentage < 0 AND -delta_percentage > 0.01::DOUBLE THEN 'buy' ELSE 'hold' END AS position FROM signals
)
SELECT symbol, window_start, weeks, mean_open, mean_high, mean_low, mean_close, mean_volume, last_timestamp, last_close, statistic, delta_percentage, position FROM positioned
