-- Evaluated at 2026-03-02 00:00 UTC.
SELECT metric_hour, CAST(sum(warnings_issued) AS BIGINT) AS warnings, CAST(sum(mutes_issued) AS BIGINT) AS mutes,
  CAST(sum(bans_issued) AS BIGINT) AS bans, CAST(sum(completed_tasks) AS BIGINT) AS completed,
  CAST(sum(escalated_count) AS BIGINT) AS escalated, CAST(sum(breached_sla_count) AS BIGINT) AS breached
FROM {{sla}} WHERE metric_hour >= TIMESTAMP '2026-03-01 00:00:00' AND metric_hour <= TIMESTAMP '2026-03-02 00:00:00'
GROUP BY metric_hour
