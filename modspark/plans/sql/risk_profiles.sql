WITH s AS ({{reputation}}), ac AS ({{activity}})
SELECT s.user_id, s.risk_level, 1.0 - s.score / 100.0 AS user_risk,
  s.risk_level IN ('watch', 'restricted') AS requires_review, s.risk_level = 'trusted' AS fast_track,
  s.risk_level = 'banned' AND coalesce(a.is_banned, false) AND a.banned_until IS NULL AS shadow_banned,
  CAST(CASE s.risk_level WHEN 'trusted' THEN 20 WHEN 'normal' THEN 10 WHEN 'watch' THEN 5 WHEN 'restricted' THEN 2 ELSE 0 END AS INTEGER) AS minute_limit,
  CAST(CASE s.risk_level WHEN 'trusted' THEN 200 WHEN 'normal' THEN 100 WHEN 'watch' THEN 50 WHEN 'restricted' THEN 20 ELSE 0 END AS INTEGER) AS hour_limit,
  coalesce(ac.posts_last_hour, 0) / 60.0 AS velocity,
  coalesce(ac.posts_last_hour, 0) > (CASE s.risk_level WHEN 'trusted' THEN 200 WHEN 'normal' THEN 100 WHEN 'watch' THEN 50 WHEN 'restricted' THEN 20 ELSE 0 END) / 2.0 AS is_bursting
FROM s LEFT JOIN ac ON ac.user_id = s.user_id LEFT JOIN accounts a ON a.id = s.user_id
