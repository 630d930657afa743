-- Brute-force trailing counts: pair every message with the same user's
-- messages at or before it in (time, id) order inside the trailing window.
WITH m AS (SELECT message_id, user_id, CAST(round(sent_at * 1000000) AS BIGINT) AS t FROM {{chat}})
SELECT a.message_id, a.user_id,
  count(*) FILTER (WHERE b.t > a.t - 60000000) AS count_1m,
  count(*) FILTER (WHERE b.t > a.t - 300000000) AS count_5m
FROM m a JOIN m b ON a.user_id = b.user_id
  AND (b.t < a.t OR (b.t = a.t AND b.message_id <= a.message_id))
  AND b.t > a.t - 300000000
GROUP BY a.message_id, a.user_id
