-- Evaluated at 2026-03-02 00:00 UTC.
WITH r AS (SELECT id, CAST(combined_risk_score AS DOUBLE) AS risk FROM mod_results WHERE created_at >= TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 24 HOUR AND created_at <= TIMESTAMPTZ '2026-03-02 00:00:00+00'),
s AS (SELECT CAST(toxicity AS DOUBLE) tox, CAST(spam_probability AS DOUBLE) spam, risk FROM model_scores m JOIN r ON r.id = m.moderation_result_id),
l AS (SELECT 'toxicity' AS score, tox AS v FROM s UNION ALL SELECT 'spam', spam FROM s UNION ALL SELECT 'risk', risk FROM s)
SELECT score, CASE WHEN v >= 0 AND v < 0.2 THEN '0.0-0.2' WHEN v >= 0.2 AND v < 0.4 THEN '0.2-0.4'
                   WHEN v >= 0.4 AND v < 0.6 THEN '0.4-0.6' WHEN v >= 0.6 AND v < 0.8 THEN '0.6-0.8' ELSE '0.8-1.0' END AS bucket,
  count(*) AS rows
FROM l GROUP BY 1, 2
