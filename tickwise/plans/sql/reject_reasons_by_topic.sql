WITH o AS (
  SELECT topic, key, value,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value) END AS obj
  FROM bar_messages WHERE regexp_full_match(topic, '(?i)prices')
), c AS (
  SELECT topic,
         CASE WHEN value IS NULL THEN 'no value' WHEN obj IS NULL THEN 'bad json'
              WHEN json_extract_string(obj, '$.timestamp') IS NULL OR json_extract_string(obj, '$.open') IS NULL
                   OR json_extract_string(obj, '$.high') IS NULL OR json_extract_string(obj, '$.low') IS NULL
                   OR json_extract_string(obj, '$.close') IS NULL OR json_extract_string(obj, '$.volume') IS NULL
                   THEN 'missing field'
              WHEN key IS NULL THEN 'no key' END AS reason
  FROM o
), per_topic AS (
  SELECT topic, reason, count(*) AS messages FROM c GROUP BY topic, reason
)
SELECT topic, reason, messages, messages / sum(messages) OVER (PARTITION BY topic) AS share
FROM per_topic QUALIFY reason IS NOT NULL
