WITH r AS (SELECT team, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM team_members WHERE listing = 'sheet')
SELECT team, email FROM r
WHERE email NOT IN (SELECT email FROM r WHERE team = 'data-platform')
