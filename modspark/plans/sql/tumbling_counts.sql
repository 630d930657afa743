-- Messages and distinct users per channel and epoch-aligned minute.
WITH m AS (SELECT *, make_timestamp(CAST(round(sent_at * 1000000) AS BIGINT)) AS ts FROM {{chat}})
SELECT channel_id, time_bucket(INTERVAL 60 SECOND, ts) AS window_start,
  time_bucket(INTERVAL 60 SECOND, ts) + INTERVAL 60 SECOND AS window_end,
  count(*) AS messages, count(DISTINCT user_id) AS users
FROM m GROUP BY ALL
