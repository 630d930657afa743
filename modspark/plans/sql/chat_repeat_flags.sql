-- Repeat flags from per-user ordered windows over the two text hashes.
-- Dotted capital I lower-cases to i plus a combining dot, as in Python and Java.
WITH m AS (
  SELECT message_id, user_id, CAST(round(sent_at * 1000000) AS BIGINT) AS t,
    substr(md5(regexp_replace(lower(replace(coalesce(text, ''), 'İ', 'i' || chr(775))), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 1, 16) AS service_hash,
    substr(md5(lower(replace(coalesce(text, ''), 'İ', 'i' || chr(775)))), 1, 16) AS windowed_hash
  FROM {{chat}}
), p AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY t, message_id) AS pos,
    row_number() OVER (PARTITION BY user_id, service_hash ORDER BY t, message_id) AS srk
  FROM m
), q AS (
  SELECT *, lag(pos) OVER (PARTITION BY user_id, windowed_hash ORDER BY pos) AS prev_pos,
    sum(CASE WHEN srk = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dh
  FROM p
)
SELECT message_id, service_hash, srk > 1 AS service_repeat,
  coalesce(pos - prev_pos <= 100, false) AS windowed_repeat, CAST(dh AS BIGINT) AS distinct_hashes
FROM q
