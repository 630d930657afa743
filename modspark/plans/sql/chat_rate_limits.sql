-- Trailing-minute limit from brute-force counts; clock-minute limit from the
-- rank inside the epoch-aligned minute.
WITH m AS (SELECT message_id, user_id, CAST(round(sent_at * 1000000) AS BIGINT) AS t FROM {{chat}}),
c AS (
  SELECT a.message_id, count(*) AS count_1m
  FROM m a JOIN m b ON a.user_id = b.user_id
    AND (b.t < a.t OR (b.t = a.t AND b.message_id <= a.message_id)) AND b.t > a.t - 60000000
  GROUP BY a.message_id
), r AS (
  SELECT message_id, row_number() OVER (PARTITION BY user_id, floor(t / 60000000) ORDER BY t, message_id) AS rk FROM m
)
SELECT r.message_id, c.count_1m > 10 AS trailing_limited, r.rk > 10 AS minute_limited
FROM r JOIN c USING (message_id)
