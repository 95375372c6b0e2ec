WITH r AS (SELECT DISTINCT ON ("partition", "offset") * FROM topic_messages WHERE topic = 'mytest.todo' AND value IS NOT NULL),
w AS (SELECT ts, unnest(string_split_regex(lower(value), '[^a-z0-9_]+')) AS word FROM r)
SELECT date_trunc('minute', ts) AS window_start, date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end, word, count(*) AS count
FROM w WHERE word <> '' GROUP BY 1, 2, 3
