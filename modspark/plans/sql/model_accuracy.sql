-- Evaluated at 2026-03-02 00:00 UTC.
WITH r AS (SELECT id, decision FROM mod_results WHERE created_at >= TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 24 HOUR AND created_at <= TIMESTAMPTZ '2026-03-02 00:00:00+00'),
s AS (SELECT CAST(toxicity AS DOUBLE) tox, CAST(hate_speech AS DOUBLE) hate, CAST(spam_probability AS DOUBLE) spam, decision
      FROM model_scores m JOIN r ON r.id = m.moderation_result_id),
i AS (SELECT CAST(explicit_nudity AS DOUBLE) nud, decision FROM image_scans x JOIN r ON r.id = x.moderation_result_id)
SELECT 'toxicity' AS model, count(*) AS rows, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (tox > 0.7 AND decision = 'rejected') OR (tox <= 0.7 AND decision = 'approved')) / count(*) END AS accuracy_pct FROM s
UNION ALL SELECT 'hate_speech', count(*), CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (hate > 0.7 AND decision = 'rejected') OR (hate <= 0.7 AND decision = 'approved')) / count(*) END FROM s
UNION ALL SELECT 'image', count(*), CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (nud > 0.7 AND decision = 'rejected') OR (nud <= 0.7 AND decision = 'approved')) / count(*) END FROM i
UNION ALL SELECT 'spam_probability', count(*), CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (spam > 0.8 AND decision = 'rejected') OR (spam <= 0.8 AND decision = 'approved')) / count(*) END FROM s
