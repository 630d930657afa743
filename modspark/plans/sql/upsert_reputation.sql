WITH b AS (SELECT user_id, count(*) AS n, max(created_at) AS last, max(severity) AS mx FROM violations_log GROUP BY user_id)
SELECT coalesce(r.user_id, b.user_id) AS user_id,
  CASE WHEN b.user_id IS NOT NULL THEN CAST(coalesce(CASE WHEN b.mx = 4 THEN NULL ELSE greatest(0.0, 100.0 - 10.0 * b.n) END, 50.0) AS DECIMAL(5,2))
       ELSE r.overall_score END AS overall_score,
  CASE WHEN b.user_id IS NOT NULL THEN CAST(b.n AS INTEGER) ELSE r.total_violations END AS total_violations,
  CASE WHEN b.user_id IS NOT NULL THEN b.last ELSE r.last_updated END AS last_updated,
  CASE WHEN r.user_id IS NULL THEN CAST(50.0 AS DECIMAL(5,2)) ELSE r.community_standing END AS community_standing
FROM reputations r FULL JOIN b ON b.user_id = r.user_id
