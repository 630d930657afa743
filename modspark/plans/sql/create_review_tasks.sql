WITH c AS (SELECT * FROM {{content}})
SELECT r.id AS result_id, r.content_id, c.user_id, c.content_type, CAST(least(5, r.severity + 1) AS INTEGER) AS priority,
  r.created_at + to_minutes(CASE least(5, r.severity + 1) WHEN 1 THEN 1440 WHEN 2 THEN 240 WHEN 3 THEN 60 WHEN 4 THEN 15 ELSE 5 END) AS sla_deadline,
  substr(c.text_content, 1, 500) AS text_preview,
  CASE WHEN c.image_url IS NOT NULL THEN [c.image_url] ELSE coalesce(c.media_urls, []) END AS image_urls,
  coalesce(r.violations, []) AS detected_violations, coalesce(CAST(s.confidence AS DOUBLE), 0.0) AS ml_confidence
FROM mod_results r JOIN c ON c.content_id = r.content_id
LEFT JOIN model_scores s ON s.moderation_result_id = r.id
WHERE r.decision = 'escalated'
