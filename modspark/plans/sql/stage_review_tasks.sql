-- Evaluated at 2026-03-02 00:00 UTC.
SELECT t.id AS task_id, v.id AS verdict_id, t.priority,
  CASE t.priority WHEN 1 THEN 'low' WHEN 2 THEN 'medium' WHEN 3 THEN 'high' WHEN 4 THEN 'urgent' WHEN 5 THEN 'critical' ELSE 'unknown' END AS priority_label,
  (epoch_us(t.sla_deadline) - epoch_us(t.created_at)) / 60000000.0 AS sla_minutes,
  (epoch_us(coalesce(t.completed_at, TIMESTAMPTZ '2026-03-02 00:00:00+00')) - epoch_us(t.created_at)) / 60000000.0 AS wait_minutes,
  CASE WHEN t.completed_at IS NOT NULL THEN t.completed_at <= t.sla_deadline
       WHEN TIMESTAMPTZ '2026-03-02 00:00:00+00' > t.sla_deadline THEN false END AS met_sla,
  t.is_completed, v.action_taken, date_trunc('hour', t.created_at AT TIME ZONE 'UTC') AS created_hour
FROM review_tasks t LEFT JOIN review_verdicts v ON v.task_id = t.id
