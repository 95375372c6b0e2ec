SELECT id, title, body, status, user_name FROM todo_rows
WHERE coalesce(lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'done', false) OR coalesce(user_name = 'guest01', false)
