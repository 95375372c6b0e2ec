WITH roster AS (
  SELECT DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM team_members WHERE listing = 'sheet'
),
subs AS (
  SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email, count(*) AS submissions
  FROM report_submissions
  WHERE submitted_at >= TIMESTAMPTZ '2026-03-23 00:00:00+00' AND submitted_at < TIMESTAMPTZ '2026-03-30 00:00:00+00'
    AND email IS NOT NULL
  GROUP BY 1
)
SELECT coalesce(r.email, s.email) AS email, r.email IS NOT NULL AS on_roster, s.email IS NOT NULL AS submitted,
  coalesce(s.submissions, 0) AS submissions
FROM roster r FULL OUTER JOIN subs s ON r.email = s.email
