WITH m AS (SELECT DISTINCT team, listing, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM team_members)
SELECT team, email FROM m WHERE listing = 'group'
EXCEPT
SELECT team, email FROM m WHERE listing = 'sheet'
