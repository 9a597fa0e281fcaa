SELECT topic, decode(key) AS symbol, decode(value) AS value, count(*) AS copies, min("offset") AS first_offset, max("offset") AS last_offset
FROM bar_messages WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY topic, key, value HAVING count(*) > 1
