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
)
SELECT email, display_name FROM names
