-- Evaluated at 2026-03-02 00:00 UTC.
WITH r AS (SELECT * FROM mod_results WHERE created_at >= TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 24 HOUR AND created_at <= TIMESTAMPTZ '2026-03-02 00:00:00+00'),
u AS (SELECT DISTINCT content_id FROM review_tasks WHERE contains(escalation_reason, 'uncertain'))
SELECT count(*) AS results,
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE decision_source = 'tier3_human') / count(*) END AS human_pct,
  CASE WHEN count(*) FILTER (WHERE decision_source = 'tier3_human') > 0 THEN
    100.0 * count(*) FILTER (WHERE decision_source = 'tier3_human' AND u.content_id IS NOT NULL)
      / count(*) FILTER (WHERE decision_source = 'tier3_human') END AS uncertain_pct
FROM r LEFT JOIN u ON u.content_id = r.content_id
