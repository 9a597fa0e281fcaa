SELECT "partition", "offset", decode(key) AS symbol, decode(value) AS value, "timestamp" FROM stat_messages WHERE topic = 'stats'
