SELECT CAST(read_at AS DATE) AS day, read_at AS ts, host, line AS message FROM log_lines
WHERE CAST(read_at AS DATE) BETWEEN DATE '2026-03-10' AND DATE '2026-03-12'
