WITH d AS (SELECT *, count(*) AS n FROM bar_history GROUP BY ALL)
SELECT symbol, CAST(sum(n) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL), 0) AS BIGINT) AS rejected,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated, min("timestamp") AS first_date, max("timestamp") AS last_date,
       CAST(coalesce(sum(n) FILTER (WHERE volume = 0), 0) AS BIGINT) AS zero_volume,
       CAST(coalesce(sum(n) FILTER (WHERE adj_close IS NULL), 0) AS BIGINT) AS null_adj_close
FROM d GROUP BY symbol
