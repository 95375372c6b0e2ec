WITH roster AS (
  SELECT DISTINCT team, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM team_members WHERE listing = 'sheet'
)
SELECT team, email FROM (
  SELECT team, email, row_number() OVER (PARTITION BY team ORDER BY md5('2026-W13' || email), email) AS rn FROM roster
) WHERE rn = 1
