WITH inv AS (SELECT DISTINCT ON (resource_id) * FROM cloud_inventory ORDER BY resource_id),
act AS (
  SELECT * FROM inv
  WHERE (kind = 'instance' AND state = 'running')
     OR (kind = 'db-cluster' AND state = 'available')
     OR (kind = 'db-instance' AND state = 'available' AND (engine IS NULL OR engine <> 'aurora'))
)
SELECT resource_id, region, kind, state, engine FROM act
