SELECT topic, count(*) AS messages, count(DISTINCT key) AS keys, min("timestamp") AS first_sent, max("timestamp") AS last_sent FROM bar_messages WHERE regexp_full_match(topic, '(?i)prices') GROUP BY topic
