WITH p AS (
  SELECT date_trunc('minute', ts) - to_minutes(CAST(minute(ts) % 5 AS BIGINT)) AS period_start,
    namespace, domain, account, metric,
    CASE metric WHEN 'ClusterStatus.red' THEN sum(value) ELSE max(value) END AS value
  FROM (SELECT DISTINCT * FROM domain_metrics)
  WHERE metric IN ('ClusterStatus.red', 'ClusterIndexWritesBlocked', 'AutomatedSnapshotFailure')
  GROUP BY 1, 2, 3, 4, 5
),
-- Failing periods that recover at the same healthy period (or never) are one incident.
f AS (
  SELECT p.*, (SELECT min(h.period_start) FROM p h
               WHERE h.namespace = p.namespace AND h.domain = p.domain AND h.account = p.account AND h.metric = p.metric
                 AND h.value = 0 AND h.period_start > p.period_start) AS recovered
  FROM p WHERE value <> 0
)
SELECT namespace, domain, account, metric, min(period_start) AS started, recovered, count(*) AS periods
FROM f GROUP BY namespace, domain, account, metric, recovered
