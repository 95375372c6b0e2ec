WITH contacts AS (
  SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email, min(contact_name) AS contact
  FROM team_members GROUP BY 1
),
names AS (
  SELECT email,
    CASE WHEN contact IS NOT NULL THEN substring(contact, 1, 3)
         WHEN contains(split_part(email, '@', 1), '.') THEN
           substring(split_part(email, '@', 1), length(split_part(split_part(email, '@', 1), '.', 1)) + 2)
           || ' ' || split_part(split_part(email, '@', 1), '.', 1)
         ELSE split_part(email, '@', 1) END AS display_name
  FROM contacts
),
roster AS (
  SELECT DISTINCT team, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM team_members WHERE listing = 'sheet'
),
subs AS (
  SELECT DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM report_submissions
  WHERE submitted_at >= TIMESTAMPTZ '2026-03-23 00:00:00+00' AND submitted_at < TIMESTAMPTZ '2026-03-30 00:00:00+00' AND email IS NOT NULL
),
missing AS (
  SELECT r.team, r.email, n.display_name FROM roster r LEFT JOIN names n ON r.email = n.email
  WHERE r.email NOT IN (SELECT email FROM subs)
)
SELECT t.team, coalesce(m.missing, 0) AS missing,
  CASE WHEN coalesce(m.missing, 0) = 0 THEN 'all submitted' ELSE m.message END AS message
FROM (SELECT DISTINCT team FROM roster) t
LEFT JOIN (SELECT team, count(DISTINCT email) AS missing, string_agg(display_name, ', ' ORDER BY display_name) AS message FROM missing GROUP BY team) m
  ON t.team = m.team
