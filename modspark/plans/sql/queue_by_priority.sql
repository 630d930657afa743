-- Evaluated at 2026-03-02 00:00 UTC.
WITH s AS (SELECT * FROM {{sla}} WHERE metric_hour >= TIMESTAMP '2026-03-01 00:00:00' AND metric_hour <= TIMESTAMP '2026-03-02 00:00:00')
SELECT metric_hour,
  CAST(coalesce(sum(pending_tasks) FILTER (WHERE priority = 1), 0) AS BIGINT) AS pending_p1,
  CAST(coalesce(sum(pending_tasks) FILTER (WHERE priority = 2), 0) AS BIGINT) AS pending_p2,
  CAST(coalesce(sum(pending_tasks) FILTER (WHERE priority = 3), 0) AS BIGINT) AS pending_p3,
  CAST(coalesce(sum(pending_tasks) FILTER (WHERE priority = 4), 0) AS BIGINT) AS pending_p4,
  CAST(coalesce(sum(pending_tasks) FILTER (WHERE priority = 5), 0) AS BIGINT) AS pending_p5,
  max(avg_wait_minutes) FILTER (WHERE priority = 5) AS wait_p5, max(avg_wait_minutes) FILTER (WHERE priority = 4) AS wait_p4,
  max(avg_wait_minutes) FILTER (WHERE priority = 3) AS wait_p3
FROM s GROUP BY metric_hour
