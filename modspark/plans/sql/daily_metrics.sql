-- Evaluated at 2026-03-02 00:00 UTC.
WITH c AS (SELECT * FROM {{content}}),
sc AS (SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS d, count(DISTINCT content_id) AS total_content, count(DISTINCT user_id) AS unique_users
       FROM c WHERE created_at IS NOT NULL GROUP BY 1),
nu AS (SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS d, count(*) AS new_users FROM accounts GROUP BY 1),
bu AS (SELECT CAST(v.created_at AT TIME ZONE 'UTC' AS DATE) AS d, count(DISTINCT c.user_id) AS banned_users
       FROM review_verdicts v JOIN c ON c.content_id = v.content_id WHERE v.user_banned GROUP BY 1),
rt AS (SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS d, avg(decision_time_seconds) AS avg_review_time_seconds FROM review_verdicts GROUP BY 1),
r AS (SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS d, count(*) AS n, count(*) FILTER (WHERE decision = 'approved') AS a,
        count(*) FILTER (WHERE decision = 'rejected') AS rj, count(*) FILTER (WHERE is_appealed) AS appeals_submitted,
        count(*) FILTER (WHERE is_appealed AND appeal_result = 'overturned') AS appeals_overturned FROM mod_results GROUP BY 1),
st AS (SELECT CAST(t.created_at AT TIME ZONE 'UTC' AS DATE) AS d,
         count(*) FILTER (WHERE CASE WHEN t.completed_at IS NOT NULL THEN t.completed_at <= t.sla_deadline WHEN TIMESTAMPTZ '2026-03-02 00:00:00+00' > t.sla_deadline THEN false END) AS m,
         count(*) FILTER (WHERE NOT CASE WHEN t.completed_at IS NOT NULL THEN t.completed_at <= t.sla_deadline WHEN TIMESTAMPTZ '2026-03-02 00:00:00+00' > t.sla_deadline THEN false END) AS b
       FROM review_tasks t LEFT JOIN review_verdicts v ON v.task_id = t.id GROUP BY 1),
days AS (SELECT d FROM sc UNION SELECT d FROM nu UNION SELECT d FROM bu UNION SELECT d FROM rt UNION SELECT d FROM r UNION SELECT d FROM st),
j AS (
  SELECT days.d AS metric_date, coalesce(total_content, 0) AS total_content, coalesce(unique_users, 0) AS unique_users,
    coalesce(new_users, 0) AS new_users, coalesce(banned_users, 0) AS banned_users,
    CASE WHEN coalesce(n, 0) > 0 THEN a / n END AS approval_rate,
    CASE WHEN coalesce(rj, 0) > 0 THEN coalesce(appeals_overturned, 0) / rj END AS false_positive_rate,
    CASE WHEN coalesce(m, 0) + coalesce(b, 0) > 0 THEN m / (m + b) END AS sla_compliance_rate,
    avg_review_time_seconds, coalesce(appeals_submitted, 0) AS appeals_submitted, coalesce(appeals_overturned, 0) AS appeals_overturned
  FROM days LEFT JOIN sc USING (d) LEFT JOIN nu USING (d) LEFT JOIN bu USING (d) LEFT JOIN rt USING (d) LEFT JOIN r USING (d) LEFT JOIN st USING (d)
)
SELECT * FROM j WHERE greatest(total_content, unique_users, new_users, banned_users, appeals_submitted, appeals_overturned) > 0
  OR coalesce(approval_rate <> 0, false) OR coalesce(false_positive_rate <> 0, false) OR coalesce(sla_compliance_rate <> 0, false)
  OR coalesce(avg_review_time_seconds <> 0, false)
