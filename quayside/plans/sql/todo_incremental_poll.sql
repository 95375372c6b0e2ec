SELECT 'mytest.todo' AS topic, id, title, body, status, user_name, event_time FROM todo_rows
WHERE event_time > TIMESTAMPTZ '2026-03-20 00:00:00+00' AND event_time <= TIMESTAMPTZ '2026-03-25 00:00:00+00'
