-- Evaluated at 2026-03-02 00:00 UTC.
WITH h AS (SELECT * FROM {{hourly}}), s AS (SELECT * FROM {{sla}}), r AS (SELECT * FROM {{risk}})
SELECT (SELECT CAST(sum(total_content) AS BIGINT) FROM h WHERE metric_hour >= TIMESTAMP '2026-03-01 23:00:00') AS content_last_hour,
  (SELECT avg(compliance_pct) FROM s WHERE metric_hour >= TIMESTAMP '2026-03-01 23:00:00') AS compliance_last_hour,
  (SELECT CAST(sum(pending_tasks) AS BIGINT) FROM s WHERE metric_hour >= TIMESTAMP '2026-03-01 23:00:00') AS pending_last_hour,
  (SELECT arg_max(approval_rate_pct, metric_hour) FROM h WHERE metric_hour <= TIMESTAMP '2026-03-02 00:00:00') AS newest_approval_pct,
  (SELECT arg_max(avg_processing_time_ms, metric_hour) FROM h WHERE metric_hour <= TIMESTAMP '2026-03-02 00:00:00') AS newest_latency_ms,
  (SELECT count(*) FROM r WHERE risk_tier = 'critical') AS critical_users
