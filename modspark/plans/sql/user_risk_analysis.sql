-- Evaluated at 2026-03-02 00:00 UTC (midnight, so d0 equals as_of).
WITH v AS (
  SELECT user_id, count(*) AS total_violations,
    count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 30 DAY) AS violations_30d,
    count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 7 DAY) AS violations_7d,
    count(*) FILTER (WHERE violation_type = 'spam') AS spam_violations,
    max(severity) AS max_severity, max(created_at) AS last_violation
  FROM violations_log GROUP BY user_id
), c AS (
  SELECT p.user_id, count(DISTINCT r.content_id) AS content_count,
    count(DISTINCT r.content_id) FILTER (WHERE r.decision = 'approved') AS approved_count
  FROM mod_results r JOIN {{content}} p ON p.content_id = r.content_id GROUP BY p.user_id
)
SELECT a.id AS user_id, coalesce(total_violations, 0) AS total_violations, coalesce(violations_30d, 0) AS violations_30d,
  coalesce(violations_7d, 0) AS violations_7d, coalesce(spam_violations, 0) AS spam_violations, max_severity, last_violation,
  coalesce(content_count, 0) AS content_count,
  CASE WHEN coalesce(violations_7d, 0) >= 3 THEN 'critical' WHEN coalesce(violations_30d, 0) >= 5 THEN 'high'
       WHEN coalesce(total_violations, 0) >= 3 THEN 'medium' ELSE 'low' END AS risk_tier,
  CASE WHEN coalesce(content_count, 0) > 0 THEN approved_count / content_count < 0.5 ELSE false END AS low_approval,
  CAST(floor((epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00') - epoch_us(a.created_at)) / 86400000000.0) AS BIGINT) AS account_age_days,
  CAST(floor((epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00') - epoch_us(a.last_active)) / 86400000000.0) AS BIGINT) AS idle_days
FROM accounts a LEFT JOIN v ON v.user_id = a.id LEFT JOIN c ON c.user_id = a.id
