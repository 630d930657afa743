-- Evaluated at 2026-03-02 00:00 UTC.
WITH r AS (SELECT id, processing_time_ms FROM mod_results WHERE created_at >= TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 24 HOUR AND created_at <= TIMESTAMPTZ '2026-03-02 00:00:00+00')
SELECT date_trunc('hour', m.created_at AT TIME ZONE 'UTC') AS hour, count(*) AS rows,
  count(*) FILTER (WHERE CAST(m.toxicity AS DOUBLE) > 0.7) AS toxic, count(*) FILTER (WHERE CAST(m.spam_probability AS DOUBLE) > 0.8) AS spam,
  avg(r.processing_time_ms) AS avg_time_ms
FROM model_scores m JOIN r ON r.id = m.moderation_result_id GROUP BY 1
