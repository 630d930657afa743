-- Burst: at least five messages in five minutes and more than two per second
-- over the last (up to) ten messages.
WITH m AS (SELECT message_id, user_id, CAST(round(sent_at * 1000000) AS BIGINT) AS t FROM {{chat}}),
c AS (
  SELECT a.message_id, count(*) AS count_5m
  FROM m a JOIN m b ON a.user_id = b.user_id
    AND (b.t < a.t OR (b.t = a.t AND b.message_id <= a.message_id)) AND b.t > a.t - 300000000
  GROUP BY a.message_id
), w AS (
  SELECT message_id, t,
    count(*) OVER (PARTITION BY user_id ORDER BY t, message_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS n,
    first_value(t) OVER (PARTITION BY user_id ORDER BY t, message_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS t0
  FROM m
)
SELECT w.message_id,
  coalesce(c.count_5m >= 5 AND (w.t - w.t0) > 0 AND w.n / ((w.t - w.t0) / 1000000.0) > 2, false) AS is_burst
FROM w JOIN c USING (message_id)
