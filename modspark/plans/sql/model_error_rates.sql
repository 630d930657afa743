-- Evaluated at 2026-03-02 00:00 UTC.
WITH r AS (SELECT id, decision FROM mod_results WHERE created_at >= TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 24 HOUR AND created_at <= TIMESTAMPTZ '2026-03-02 00:00:00+00'),
s AS (SELECT CAST(toxicity AS DOUBLE) tox, decision FROM model_scores m JOIN r ON r.id = m.moderation_result_id)
SELECT count(*) AS rows,
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE tox <= 0.7 AND decision = 'rejected') / count(*) END AS false_negative_pct,
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE tox > 0.7 AND decision = 'approved') / count(*) END AS false_positive_pct
FROM s
