-- Evaluated at the newest stored chat decision, over 24 hours.
WITH d AS (SELECT * FROM chat_decisions WHERE created_at >= (SELECT max(created_at) FROM chat_decisions) - INTERVAL 24 HOUR AND created_at <= (SELECT max(created_at) FROM chat_decisions)),
a AS (SELECT count(*) AS total, count(*) FILTER (WHERE decision = 'approved') AS approved,
        count(*) FILTER (WHERE decision = 'rejected') AS rejected, avg(processing_time_ms) AS lat FROM d)
SELECT total, approved, rejected,
  CASE WHEN total > 0 THEN approved / total ELSE 0.0 END AS approval_rate,
  CASE WHEN total > 0 THEN rejected / total ELSE 0.0 END AS rejection_rate,
  CAST(trunc(lat) AS BIGINT) AS avg_latency_ms, total / (24 * 3600.0) AS throughput_per_s,
  (SELECT count(*) FROM review_tasks WHERE NOT is_completed) AS open_tasks
FROM a
