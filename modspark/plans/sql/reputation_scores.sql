-- Evaluated at 2026-03-02 00:00 UTC.
WITH ac AS ({{activity}}), im AS ({{impact}}),
st AS (SELECT user_id, arg_max(community_standing, last_updated) AS standing FROM reputations GROUP BY user_id),
b AS (
  SELECT a.id AS user_id,
    CASE WHEN coalesce(ac.approved_posts, 0) + coalesce(ac.rejected_posts, 0) = 0 THEN 1.0
         ELSE ac.approved_posts / (ac.approved_posts + ac.rejected_posts) END AS approval_rate,
    greatest(0, CAST(floor((epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00') - epoch_us(a.created_at)) / 86400000000.0) AS BIGINT)) AS age_days,
    coalesce(im.impact, 0.0) AS impact, coalesce(CAST(st.standing AS DOUBLE), 50.0) AS standing,
    coalesce(ac.violations_last_30_days, 0) AS v
  FROM accounts a LEFT JOIN ac ON ac.user_id = a.id LEFT JOIN im ON im.user_id = a.id LEFT JOIN st ON st.user_id = a.id
), s AS (
  SELECT *, 0.3 * 100.0 * approval_rate + 0.2 * least(100.0, age_days / 3.65) + 0.3 * (100.0 - impact) + 0.2 * standing AS score FROM b
)
SELECT user_id, approval_rate, age_days, impact, score, v AS violations_last_30_days,
  CASE WHEN score >= 80 AND v = 0 THEN 'trusted' WHEN score >= 50 AND v <= 1 THEN 'normal'
       WHEN score >= 30 OR v <= 3 THEN 'watch' WHEN score >= 10 THEN 'restricted' ELSE 'banned' END AS risk_level
FROM s
