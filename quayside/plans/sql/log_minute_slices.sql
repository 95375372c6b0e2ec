SELECT tag, strftime(date_trunc('minute', read_at), '%Y-%m-%d') AS dt, date_trunc('minute', read_at) AS slice_start,
  host, line AS message
FROM (SELECT DISTINCT * FROM log_lines)
