-- Evaluated at the newest stored chat decision, over 24 hours.
SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AS hour, count(*) AS total,
  count(*) FILTER (WHERE decision = 'approved') AS approved, count(*) FILTER (WHERE decision = 'rejected') AS rejected,
  avg(processing_time_ms) AS avg_latency_ms
FROM chat_decisions WHERE created_at >= (SELECT max(created_at) FROM chat_decisions) - INTERVAL 24 HOUR AND created_at <= (SELECT max(created_at) FROM chat_decisions) GROUP BY 1
