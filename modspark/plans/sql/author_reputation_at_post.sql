WITH firsts AS (
  SELECT content_id, user_id, coalesce(created_at, received_at) AS posted_at FROM posts
  QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY received_at, user_id DESC NULLS LAST, created_at DESC NULLS LAST) = 1
), decided AS (
  SELECT p.content_id, count(*) FILTER (r.decision = 'approved') AS ok, count(*) FILTER (r.decision = 'rejected') AS bad
  FROM firsts p JOIN firsts q ON q.user_id = p.user_id JOIN mod_results r ON r.content_id = q.content_id AND r.created_at < p.posted_at GROUP BY ALL
), violated AS (
  SELECT p.content_id, count(*) FILTER (v.created_at > p.posted_at - INTERVAL 30 DAYS) AS recent,
    least(100.0, sum(10.0 * v.severity * exp(-floor((epoch_us(p.posted_at) - epoch_us(v.created_at)) / 86400000000.0) / 90.0))) AS impact
  FROM firsts p JOIN violations_log v ON v.user_id = p.user_id AND v.created_at < p.posted_at GROUP BY ALL
), scored AS (
  SELECT p.*, a.id IS NOT NULL AS known, coalesce(recent, 0) AS recent,
    30.0 * CASE WHEN coalesce(ok + bad, 0) = 0 THEN 1.0 ELSE ok / (ok + bad) END
    + 0.2 * least(100.0, greatest(0, floor((epoch_us(posted_at) - epoch_us(a.created_at)) / 86400000000.0)) / 3.65)
    + 0.3 * (100.0 - coalesce(impact, 0.0)) + 10.0 AS score
  FROM firsts p LEFT JOIN accounts a ON a.id = p.user_id LEFT JOIN decided USING (content_id) LEFT JOIN violated USING (content_id)
)
SELECT content_id, user_id, posted_at, CASE WHEN known THEN score ELSE 50.0 END AS score,
  CASE WHEN NOT known THEN 'normal' WHEN score >= 80 AND recent = 0 THEN 'trusted' WHEN score >= 50 AND recent <= 1 THEN 'normal'
       WHEN score >= 30 OR recent <= 3 THEN 'watch' WHEN score >= 10 THEN 'restricted' ELSE 'banned' END AS risk_level
FROM scored
