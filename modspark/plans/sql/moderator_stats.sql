-- Evaluated at 2026-03-02 00:00 UTC.
WITH v AS (SELECT * FROM review_verdicts WHERE created_at <= TIMESTAMPTZ '2026-03-02 00:00:00+00'),
o AS (SELECT DISTINCT content_id FROM mod_results WHERE appeal_result = 'overturned'),
j AS (SELECT v.*, t.id IS NOT NULL AS has_task, coalesce(t.completed_at <= t.sla_deadline, false) AS in_sla, o.content_id IS NOT NULL AS over
      FROM v LEFT JOIN review_tasks t ON t.id = v.task_id LEFT JOIN o ON o.content_id = v.content_id),
vt AS (SELECT moderator_id, list_sort(list(DISTINCT x)) AS violation_types FROM (SELECT moderator_id, unnest(confirmed_violations) AS x FROM v) GROUP BY 1)
SELECT j.moderator_id, count(*) AS decided, count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-03-02 00:00:00+00') AS today,
  count(*) FILTER (WHERE created_at > TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 7 DAY) AS week, count(*) FILTER (WHERE created_at > TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 30 DAY) AS month,
  avg(decision_time_seconds) AS mean_decision_seconds,
  avg(CASE WHEN in_sla THEN 1.0 ELSE 0.0 END) FILTER (WHERE has_task) AS sla_rate,
  count(*) FILTER (WHERE over) AS overturned, 1.0 - count(*) FILTER (WHERE over) / count(*) AS accuracy,
  coalesce(any_value(vt.violation_types), []) AS violation_types
FROM j LEFT JOIN vt ON vt.moderator_id = j.moderator_id GROUP BY j.moderator_id
