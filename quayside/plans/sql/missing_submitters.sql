WITH roster AS (
  SELECT DISTINCT team, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM team_members WHERE listing = 'sheet'
),
subs AS (
  SELECT DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM report_submissions
  WHERE submitted_at >= TIMESTAMPTZ '2026-03-23 00:00:00+00' AND submitted_at < TIMESTAMPTZ '2026-03-30 00:00:00+00'
    AND email IS NOT NULL
)
SELECT team, email FROM roster WHERE email NOT IN (SELECT email FROM subs)
