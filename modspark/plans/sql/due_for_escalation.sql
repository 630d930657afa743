-- Evaluated at 2026-03-02 00:00 UTC.
WITH t AS (
  SELECT id, priority, assigned_to, (epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00') - epoch_us(created_at)) / 60000000.0 AS age_minutes,
    CASE priority WHEN 1 THEN 1200 WHEN 2 THEN 180 WHEN 3 THEN 45 WHEN 4 THEN 10 WHEN 5 THEN 2 END AS lim
  FROM review_tasks WHERE NOT is_completed AND created_at <= TIMESTAMPTZ '2026-03-02 00:00:00+00'
)
SELECT id AS task_id, priority, age_minutes, assigned_to FROM t WHERE lim IS NOT NULL AND age_minutes > lim
