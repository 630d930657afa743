-- Per channel and epoch-aligned minute: active users, message rate, spam messages, raid and spam-wave flags.
WITH m AS (
  SELECT c.channel_id, c.user_id, make_timestamp(CAST(round(c.sent_at * 1000000) AS BIGINT)) AS ts,
         s.spam_score > 0.8 OR s.has_blocked_phrase AS is_spam
  FROM {{chat}} c JOIN {{signals}} s USING (message_id)
),
g AS (
  SELECT channel_id, time_bucket(INTERVAL 60 SECOND, ts) AS window_start, count(*) AS n,
         count(DISTINCT user_id) AS active_users, count(*) FILTER (WHERE is_spam) AS spam_messages
  FROM m GROUP BY ALL
)
SELECT channel_id, window_start, active_users, CAST(n AS DOUBLE) / 60.0 AS message_rate, spam_messages,
  CAST(n AS DOUBLE) / 60.0 > 50.0 AS is_raid,
  CAST(n AS DOUBLE) / 60.0 > 10.0 AND spam_messages * 2 >= n AS is_spam_wave
FROM g
