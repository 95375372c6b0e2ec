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
open_hits AS (SELECT a.resource_id, a.group_id, a.region, a.kind FROM att a JOIN grp g ON a.region = g.region AND a.group_id = g.group_id),
tagged AS (
  SELECT resource_id, region, kind, tags,
    list_sort(list_distinct(list_filter(list_transform(tags, lambda x: lower(regexp_replace(x.key, '^\s+|\s+$', '', 'g'))), lambda k: k IS NOT NULL))) AS keys,
    list_filter(tags, lambda x: coalesce(contains(lower(regexp_replace(x.key, '^\s+|\s+$', '', 'g')), 'expiry-date'), false)) AS ex
  FROM act WHERE tags IS NOT NULL
),
checks AS (
  SELECT resource_id, region, kind, keys, ex,
    list_filter(['name', 'owner', 'expiry-date'], lambda k: NOT list_contains(keys, k)) AS missing,
    coalesce(list_aggregate(list_transform(ex, lambda x: coalesce(regexp_replace(x.value, '^\s+|\s+$', '', 'g') <= '2026-03-29', false)), 'bool_or'), false) AS expired,
    coalesce(list_aggregate(list_transform(ex, lambda x: NOT coalesce(regexp_full_match(regexp_replace(x.value, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(regexp_replace(x.value, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') IS NOT NULL, false)), 'bool_or'), false) AS malformed
  FROM tagged
),
verdicts AS (
  SELECT a.resource_id, a.region, a.kind,
    CASE WHEN o.resource_id IS NOT NULL THEN ['open_ingress']
         WHEN a.tags IS NULL THEN ['no_tags']
         ELSE list_concat(CASE WHEN c.expired THEN ['expired'] ELSE []::VARCHAR[] END,
                          CASE WHEN len(c.missing) > 0 THEN ['missing_tags'] ELSE []::VARCHAR[] END) END AS reasons
  FROM act a
  LEFT JOIN (SELECT DISTINCT resource_id FROM open_hits) o ON a.resource_id = o.resource_id
  LEFT JOIN checks c ON a.resource_id = c.resource_id
)
SELECT resource_id, region, kind, reasons FROM verdicts WHERE len(reasons) > 0
