SELECT tag, date_trunc('minute', read_at) AS slice_start, count(*) AS lines, count(DISTINCT host) AS hosts,
  sum(strlen(line) + 1) AS bytes
FROM (SELECT DISTINCT * FROM log_lines)
GROUP BY 1, 2
