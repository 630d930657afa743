-- Evaluated at the newest stored chat decision, over one hour.
SELECT date_trunc('minute', created_at AT TIME ZONE 'UTC') AS minute, count(*) AS total,
  count(*) FILTER (WHERE decision = 'approved') AS approved, count(*) FILTER (WHERE decision = 'rejected') AS blocked,
  avg(processing_time_ms) AS avg_latency_ms, quantile_cont(processing_time_ms, 0.99) AS p99_latency_ms,
  count(*) FILTER (WHERE list_contains(violations, 'spam')) AS spam,
  count(*) FILTER (WHERE list_contains(violations, 'harassment')) AS harassment,
  count(*) FILTER (WHERE is_repeat_message) AS repeats, count(*) FILTER (WHERE is_rate_limited) AS rate_limited
FROM chat_decisions WHERE created_at >= (SELECT max(created_at) FROM chat_decisions) - INTERVAL 1 HOUR AND created_at <= (SELECT max(created_at) FROM chat_decisions) GROUP BY 1
