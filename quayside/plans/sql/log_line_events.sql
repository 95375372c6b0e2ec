SELECT CAST(read_at AS DATE) AS day, read_at AS ts, host, line AS message FROM log_lines
