SELECT topic, "partition", count(*) AS messages, count(DISTINCT key) AS keys,
       count(*) FILTER (WHERE key IS NULL) AS null_keys, count(*) FILTER (WHERE value IS NULL) AS null_values,
       min("offset") AS min_offset, max("offset") AS max_offset, min("timestamp") AS first_sent, max("timestamp") AS last_sent
FROM bar_messages GROUP BY topic, "partition"
