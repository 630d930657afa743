-- Evaluated at 2026-03-02 00:00 UTC.
WITH s AS (
  SELECT t.priority, t.is_completed, t.is_escalated, v.decision_time_seconds, v.user_warning_issued, v.user_muted, v.user_banned,
    date_trunc('hour', t.created_at AT TIME ZONE 'UTC') AS h,
    (epoch_us(coalesce(t.completed_at, TIMESTAMPTZ '2026-03-02 00:00:00+00')) - epoch_us(t.created_at)) / 60000000.0 AS wait,
    CASE WHEN t.completed_at IS NOT NULL THEN t.completed_at <= t.sla_deadline
         WHEN TIMESTAMPTZ '2026-03-02 00:00:00+00' > t.sla_deadline THEN false END AS met
  FROM review_tasks t LEFT JOIN review_verdicts v ON v.task_id = t.id
), g AS (
  SELECT h AS metric_hour, priority, count(*) AS total_tasks,
    count(*) FILTER (WHERE is_completed) AS completed_tasks, count(*) FILTER (WHERE NOT is_completed) AS pending_tasks,
    count(*) FILTER (WHERE met) AS met_sla_count, count(*) FILTER (WHERE NOT met) AS breached_sla_count,
    round(avg(wait), 2) AS avg_wait_minutes, round(max(wait), 2) AS max_wait_minutes,
    min(wait) FILTER (WHERE is_completed) AS min_completion_minutes,
    avg(decision_time_seconds) FILTER (WHERE decision_time_seconds > 0) AS avg_decision_seconds,
    count(*) FILTER (WHERE is_escalated) AS escalated_count, count(*) FILTER (WHERE user_warning_issued) AS warnings_issued,
    count(*) FILTER (WHERE user_muted) AS mutes_issued, count(*) FILTER (WHERE user_banned) AS bans_issued
  FROM s GROUP BY h, priority
)
SELECT metric_hour, priority, total_tasks, completed_tasks, pending_tasks, met_sla_count, breached_sla_count,
  CASE WHEN met_sla_count + breached_sla_count = 0 THEN 100.0 ELSE round(100.0 * met_sla_count / (met_sla_count + breached_sla_count), 2) END AS compliance_pct,
  avg_wait_minutes, max_wait_minutes, min_completion_minutes, avg_decision_seconds, escalated_count, warnings_issued, mutes_issued, bans_issued
FROM g
