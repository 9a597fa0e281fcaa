SELECT *,
       [c FOR c IN [CASE WHEN open IS NULL THEN 'open' END, CASE WHEN high IS NULL THEN 'high' END,
                    CASE WHEN low IS NULL THEN 'low' END, CASE WHEN close IS NULL THEN 'close' END,
                    CASE WHEN volume IS NULL THEN 'volume' END] IF c IS NOT NULL] AS missing
FROM bar_history
WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
