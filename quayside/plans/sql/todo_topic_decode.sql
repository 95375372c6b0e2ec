WITH r AS (
  SELECT *, coalesce(value IS NOT NULL AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', false) AS valid
  FROM (SELECT DISTINCT ON ("partition", "offset") * FROM topic_messages WHERE topic = 'mytest.todo')
)
SELECT "partition", "offset", ts, valid,
  CASE WHEN valid THEN CAST(json_extract(CASE WHEN valid THEN value END, '$.id') AS BIGINT) END AS id,
  CASE WHEN valid THEN json_extract_string(CASE WHEN valid THEN value END, '$.title') END AS title,
  CASE WHEN valid THEN json_extract_string(CASE WHEN valid THEN value END, '$.body') END AS body,
  CASE WHEN valid THEN make_timestamp(CAST(json_extract(CASE WHEN valid THEN value END, '$.EVENT_TIME') AS BIGINT) * 1000) END AS event_time
FROM r
