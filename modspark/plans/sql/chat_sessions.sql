-- Sessions by gaps and islands: a gap of more than 120 s starts a session.
WITH m AS (SELECT user_id, channel_id, message_id, CAST(round(sent_at * 1000000) AS BIGINT) AS t FROM {{chat}}),
g AS (SELECT *, t - lag(t) OVER (PARTITION BY user_id ORDER BY t, message_id) AS gap FROM m),
s AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 120000000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_id ORDER BY t, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM g)
SELECT user_id, make_timestamp(min(t)) AS session_start, make_timestamp(max(t)) AS session_end,
  count(*) AS messages, count(DISTINCT channel_id) AS channels
FROM s GROUP BY user_id, sn
