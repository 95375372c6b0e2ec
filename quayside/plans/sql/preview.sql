SELECT 'first' AS "end", CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS pos, id, title, status, event_time
FROM todo_rows QUALIFY pos <= 10
UNION ALL
SELECT 'last' AS "end", CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS pos, id, title, status, event_time
FROM todo_rows QUALIFY pos <= 10
