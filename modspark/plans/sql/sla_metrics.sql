-- Evaluated at 2026-03-02 00:00 UTC.
WITH t AS (
  SELECT priority, created_at, date_trunc('hour', created_at AT TIME ZONE 'UTC') AS h,
    (epoch_us(coalesce(completed_at, TIMESTAMPTZ '2026-03-02 00:00:00+00')) - epoch_us(created_at)) / 1000000.0 AS w,
    CASE WHEN completed_at IS NOT NULL THEN completed_at <= sla_deadline WHEN TIMESTAMPTZ '2026-03-02 00:00:00+00' > sla_deadline THEN false END AS met
  FROM review_tasks
), g AS (
  SELECT 'hour' AS period, h AS metric_hour, priority, count(*) AS total_tasks, count(*) FILTER (WHERE met) AS completed_within_sla,
    count(*) FILTER (WHERE NOT met) AS breached_sla, CAST(trunc(avg(w)) AS BIGINT) AS avg_wait_seconds, CAST(trunc(max(w)) AS BIGINT) AS max_wait_seconds
  FROM t GROUP BY h, priority
  UNION ALL
  SELECT '7d', TIMESTAMP '2026-03-02 00:00:00', priority, count(*), count(*) FILTER (WHERE met), count(*) FILTER (WHERE NOT met),
    CAST(trunc(avg(w)) AS BIGINT), CAST(trunc(max(w)) AS BIGINT)
  FROM t WHERE created_at > TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 7 DAY AND created_at <= TIMESTAMPTZ '2026-03-02 00:00:00+00' GROUP BY priority
)
SELECT *, CASE WHEN completed_within_sla + breached_sla > 0 THEN 100.0 * completed_within_sla / (completed_within_sla + breached_sla) END AS compliance_pct FROM g
