-- Existing table: tasks created before 2026-02-15; batch: tasks created from 2026-02-14 on.
WITH e AS (SELECT * FROM review_tasks WHERE created_at < TIMESTAMPTZ '2026-02-15 00:00:00+00'),
n AS (SELECT * FROM review_tasks WHERE created_at >= TIMESTAMPTZ '2026-02-15 00:00:00+00' - INTERVAL 1 DAY)
SELECT id, content_id, priority, sla_deadline, is_completed, created_at FROM e
UNION ALL SELECT id, content_id, priority, sla_deadline, is_completed, created_at FROM n WHERE id NOT IN (SELECT id FROM e)
