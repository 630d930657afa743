-- Evaluated at the newest stored chat decision, over the newest 100 decisions.
WITH r AS (SELECT * FROM chat_decisions ORDER BY created_at DESC, id DESC LIMIT 100)
SELECT count(*) FILTER (WHERE created_at >= (SELECT max(created_at) FROM chat_decisions) - INTERVAL 10 SECOND AND created_at <= (SELECT max(created_at) FROM chat_decisions)) / 10.0 AS per_second,
  avg(processing_time_ms) AS avg_latency_ms, count(*) FILTER (WHERE decision = 'rejected') AS blocked,
  count(*) FILTER (WHERE is_burst_detected) AS bursts
FROM r
