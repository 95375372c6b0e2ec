WITH env AS (
  SELECT CAST(value AS JSON) AS v FROM (SELECT DISTINCT value FROM topic_messages WHERE json_valid(value) AND topic SIMILAR TO '[^.]+\.[^.]+\.todo')
),
c AS (
  SELECT DISTINCT ON (id, seq) * FROM (
    SELECT CAST(CASE v->>'$.op' WHEN 'd' THEN v->>'$.before.id' ELSE v->>'$.after.id' END AS BIGINT) AS id,
      CAST(v->>'$.seq' AS BIGINT) AS seq, v->>'$.op' AS op, v->>'$.after.title' AS title, v->>'$.after.status' AS status,
      v->>'$.after.user_name' AS user_name, make_timestamptz(CAST(v->>'$.source.ts_ms' AS BIGINT) * 1000) AS valid_from
    FROM env WHERE v->>'$.source.db' = 'test' AND v->>'$.op' IN ('c', 'u', 'r', 'd')
  ) WHERE id IS NOT NULL
),
n AS (SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY seq) AS valid_to FROM c)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY seq) AS version, op, title, status, user_name, valid_from, valid_to
FROM n WHERE op <> 'd'
