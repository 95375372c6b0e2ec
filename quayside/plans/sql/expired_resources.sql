WITH inv AS (SELECT DISTINCT ON (resource_id) * FROM cloud_inventory ORDER BY resource_id),
act AS (
  SELECT * FROM inv
  WHERE (kind = 'instance' AND state = 'running')
     OR (kind = 'db-cluster' AND state = 'available')
     OR (kind = 'db-instance' AND state = 'available' AND (engine IS NULL OR engine <> 'aurora'))
),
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
)
SELECT resource_id, region, kind, expired, malformed FROM checks WHERE len(ex) > 0
