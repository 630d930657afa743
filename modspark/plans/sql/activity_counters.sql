-- Evaluated at 2026-03-02 00:00 UTC.
WITH c AS (SELECT * FROM {{content}}),
r AS (SELECT c.user_id, r.content_id, r.decision, c.created_at AS c_at FROM mod_results r JOIN c ON c.content_id = r.content_id
      WHERE r.created_at <= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND c.user_id IS NOT NULL),
p AS (SELECT user_id, count(*) FILTER (WHERE decision = 'approved') AS approved_posts,
        count(*) FILTER (WHERE decision = 'rejected') AS rejected_posts,
        count(DISTINCT content_id) FILTER (WHERE c_at > TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 1 HOUR AND c_at <= TIMESTAMPTZ '2026-03-02 00:00:00+00') AS posts_last_hour,
        count(DISTINCT content_id) FILTER (WHERE c_at > TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 1 DAY AND c_at <= TIMESTAMPTZ '2026-03-02 00:00:00+00') AS posts_last_day,
        count(DISTINCT content_id) FILTER (WHERE c_at > TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 7 DAY AND c_at <= TIMESTAMPTZ '2026-03-02 00:00:00+00') AS posts_last_week
      FROM r GROUP BY user_id),
v AS (SELECT user_id, count(*) AS total_violations, count(*) FILTER (WHERE created_at > TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 30 DAY) AS violations_last_30_days,
        max(created_at) AS last_violation FROM violations_log WHERE created_at <= TIMESTAMPTZ '2026-03-02 00:00:00+00' GROUP BY user_id)
SELECT coalesce(p.user_id, v.user_id) AS user_id,
  coalesce(approved_posts, 0) + coalesce(rejected_posts, 0) AS total_posts,
  coalesce(approved_posts, 0) AS approved_posts, coalesce(rejected_posts, 0) AS rejected_posts,
  coalesce(posts_last_hour, 0) AS posts_last_hour, coalesce(posts_last_day, 0) AS posts_last_day,
  coalesce(posts_last_week, 0) AS posts_last_week, coalesce(total_violations, 0) AS total_violations,
  coalesce(violations_last_30_days, 0) AS violations_last_30_days, last_violation
FROM p FULL JOIN v ON v.user_id = p.user_id
