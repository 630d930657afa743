-- Evaluated at 2026-03-02 00:00 UTC.
WITH seen AS (SELECT DISTINCT user_id AS id FROM posts WHERE user_id IS NOT NULL)
SELECT coalesce(a.id, s.id) AS id,
  CASE WHEN s.id IS NOT NULL THEN 'user_' || substr(coalesce(a.id, s.id), 1, 8) ELSE a.username END AS username,
  a.email,
  CASE WHEN s.id IS NOT NULL THEN coalesce(a.is_active, true) ELSE a.is_active END AS is_active,
  CASE WHEN s.id IS NOT NULL THEN coalesce(a.risk_level, 'normal') ELSE a.risk_level END AS risk_level,
  CASE WHEN s.id IS NOT NULL THEN coalesce(a.is_banned, false) ELSE a.is_banned END AS is_banned,
  CASE WHEN s.id IS NOT NULL THEN coalesce(a.created_at, TIMESTAMPTZ '2026-03-02 00:00:00+00') ELSE a.created_at END AS created_at,
  CASE WHEN s.id IS NOT NULL THEN TIMESTAMPTZ '2026-03-02 00:00:00+00' ELSE a.updated_at END AS updated_at
FROM accounts a FULL JOIN seen s ON s.id = a.id
