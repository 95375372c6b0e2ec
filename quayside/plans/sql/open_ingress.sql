WITH inv AS (SELECT DISTINCT ON (resource_id) * FROM cloud_inventory ORDER BY resource_id),
act AS (
  SELECT * FROM inv
  WHERE (kind = 'instance' AND state = 'running')
     OR (kind = 'db-cluster' AND state = 'available')
     OR (kind = 'db-instance' AND state = 'available' AND (engine IS NULL OR engine <> 'aurora'))
),
grp AS (
  SELECT region, resource_id AS group_id FROM inv
  WHERE kind = 'security-group'
    AND len(list_filter(coalesce(rules, []), lambda r: coalesce(list_contains(r.cidrs, '0.0.0.0/0'), false))) > 0
),
att AS (SELECT DISTINCT resource_id, region, kind, group_id FROM (SELECT resource_id, region, kind, unnest(group_ids) AS group_id FROM act)),
open_hits AS (SELECT a.resource_id, a.group_id, a.region, a.kind FROM att a JOIN grp g ON a.region = g.region AND a.group_id = g.group_id)
SELECT resource_id, group_id, region, kind FROM open_hits
