SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder, count(*) AS files, sum(size_bytes) AS bytes
FROM landing_files GROUP BY ROLLUP (1)
