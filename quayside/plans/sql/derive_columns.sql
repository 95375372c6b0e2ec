SELECT id AS number,
  CASE WHEN CAST(id AS HUGEINT) + 10 <= 9223372036854775807 THEN id + 10 END AS plus_ten,
  ((CAST(id AS HUGEINT) + 5) * 200) - 6 < 50000 AS flag
FROM todo_rows
