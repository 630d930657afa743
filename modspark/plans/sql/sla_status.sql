-- Evaluated at 2026-03-02 00:00 UTC.
WITH t AS (
  SELECT id, created_at, sla_deadline,
    (epoch_us(sla_deadline) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 1000000.0 AS seconds_left,
    (epoch_us(sla_deadline) - epoch_us(created_at)) / 1000000.0 AS win
  FROM review_tasks
)
SELECT id AS task_id, seconds_left, TIMESTAMPTZ '2026-03-02 00:00:00+00' > sla_deadline AS is_breached,
  CASE WHEN win <= 0 THEN 0.0 ELSE greatest(0.0, seconds_left / win * 100.0) END AS pct_left,
  CASE WHEN seconds_left < 0 THEN 'OVERDUE'
       WHEN floor(seconds_left / 60) < 60 THEN CAST(CAST(floor(seconds_left / 60) AS BIGINT) AS VARCHAR) || 'm'
       ELSE CAST(CAST(floor(floor(seconds_left / 60) / 60) AS BIGINT) AS VARCHAR) || 'h '
            || CAST(CAST(floor(seconds_left / 60) AS BIGINT) % 60 AS VARCHAR) || 'm' END AS label
FROM t
