WITH p AS ({{profiles}}), c AS (SELECT * FROM {{content}})
SELECT c.content_id, c.user_id, coalesce(p.risk_level, 'normal') AS risk_level, coalesce(p.user_risk, 0.5) AS user_risk,
  coalesce(p.requires_review, false) AS requires_review, coalesce(p.fast_track, false) AS fast_track,
  coalesce(p.is_bursting, false) AS is_bursting
FROM c LEFT JOIN p ON p.user_id = c.user_id
