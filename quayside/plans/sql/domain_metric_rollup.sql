WITH d AS (SELECT DISTINCT * FROM domain_metrics),
p AS (
  SELECT date_trunc('minute', ts) - to_minutes(CAST(minute(ts) % 5 AS BIGINT)) AS period_start,
    namespace, domain, account, metric, value,
    CASE WHEN metric IN ('ClusterStatus.green', 'ClusterStatus.yellow', 'ClusterStatus.red', 'FreeStorageSpace') THEN 'sum'
         WHEN metric IN ('ClusterIndexWritesBlocked', 'Nodes', 'AutomatedSnapshotFailure', 'CPUUtilization') THEN 'max'
         ELSE 'avg' END AS stat
  FROM d
  WHERE metric IN ('ClusterStatus.green', 'ClusterStatus.yellow', 'ClusterStatus.red', 'FreeStorageSpace',
                   'ClusterIndexWritesBlocked', 'Nodes', 'AutomatedSnapshotFailure', 'CPUUtilization',
                   'KibanaHealthyNodes', 'SearchableDocuments')
)
SELECT period_start, namespace, domain, account, metric, stat,
  CASE stat WHEN 'sum' THEN sum(value) WHEN 'max' THEN max(value) ELSE avg(value) END AS value
FROM p GROUP BY period_start, namespace, domain, account, metric, stat
