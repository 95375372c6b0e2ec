WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages),
env AS (
  SELECT topic, "partition", "offset", ts, value,
    regexp_replace(topic, '^([^.]+)\.([^.]+)\.([^.]+)$', '\3') AS routed,
    json_extract_string(CASE WHEN json_valid(value) THEN value END, '$.source.db') AS db, json_extract_string(CASE WHEN json_valid(value) THEN value END, '$.op') AS op,
    CAST(json_extract(CASE WHEN json_valid(value) THEN value END, '$.seq') AS BIGINT) AS seq,
    CAST(json_extract(CASE WHEN json_valid(value) THEN value END, '$.after.id') AS BIGINT) AS after_id,
    CAST(json_extract(CASE WHEN json_valid(value) THEN value END, '$.before.id') AS BIGINT) AS before_id,
    json_extract_string(CASE WHEN json_valid(value) THEN value END, '$.after.title') AS title, json_extract_string(CASE WHEN json_valid(value) THEN value END, '$.after.status') AS status,
    json_extract_string(CASE WHEN json_valid(value) THEN value END, '$.after.user_name') AS user_name,
    CAST(json_extract(CASE WHEN json_valid(value) THEN value END, '$.after.EVENT_TIME') AS BIGINT) AS event_time_ms
  FROM recs WHERE value IS NOT NULL AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
)
SELECT id, title, status, user_name, event_time_ms FROM (
  SELECT CASE WHEN op = 'd' THEN before_id ELSE after_id END AS id, op, title, status, user_name, event_time_ms,
    row_number() OVER (PARTITION BY CASE WHEN op = 'd' THEN before_id ELSE after_id END ORDER BY seq DESC, op = 'd' DESC) AS rn
  FROM env WHERE routed = 'todo' AND db = 'test' AND op IN ('c', 'u', 'r', 'd')
) WHERE rn = 1 AND op <> 'd' AND id IS NOT NULL
