-- Each message falls in the five windows [s, s + 300 s) whose start s is a
-- multiple of 60 s with s <= t < s + 300 s.
WITH m AS (SELECT user_id, CAST(round(sent_at * 1000000) AS BIGINT) AS t FROM {{chat}}),
x AS (SELECT user_id, (CAST(floor(t / 60000000) AS BIGINT) - k) * 60000000 AS s FROM m, range(0, 5) r(k))
SELECT user_id, make_timestamp(s) AS window_start, make_timestamp(s + 300000000) AS window_end, count(*) AS messages
FROM x GROUP BY ALL
