-- Evaluated at the newest stored chat decision.
WITH d AS (SELECT * FROM chat_decisions WHERE created_at >= (SELECT max(created_at) FROM chat_decisions) - INTERVAL 5 MINUTE AND created_at <= (SELECT max(created_at) FROM chat_decisions))
SELECT count(*) FILTER (WHERE created_at >= (SELECT max(created_at) FROM chat_decisions) - INTERVAL 1 MINUTE) AS messages_1m, avg(processing_time_ms) AS avg_latency_ms,
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE decision = 'rejected') / count(*) END AS block_pct,
  count(*) FILTER (WHERE is_rate_limited) AS rate_limited, count(*) FILTER (WHERE is_burst_detected) AS bursts,
  count(DISTINCT channel_id) AS channels
FROM d
