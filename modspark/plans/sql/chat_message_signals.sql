-- Service-profile chat signals computed directly from each message's text.
WITH m AS (SELECT message_id, coalesce(text, '') AS x FROM {{chat}}),
s AS (
  SELECT message_id, x,
    list_max(list_transform(range(1, length(x) + 1),
      lambda i: CASE WHEN i + 4 <= length(x) AND substr(x, i, 5) = repeat(substr(x, i, 1), 5) THEN 1 ELSE 0 END)) AS run5,
    length(regexp_replace(x, '[^\p{Lu}]', '', 'g')) AS caps,
    (length(x) - length(replace(x, 'http://', ''))) // 7 + (length(x) - length(replace(x, 'https://', ''))) // 8 AS links,
    lower(x) AS lx
  FROM m
)
SELECT message_id,
  least(1.0, (CASE WHEN coalesce(run5, 0) = 1 THEN 0.3 ELSE 0.0 END)
           + (CASE WHEN length(x) > 0 AND caps / length(x) >= 0.7 THEN 0.3 ELSE 0.0 END)
           + (CASE WHEN links >= 3 THEN 0.4 ELSE 0.0 END)) AS spam_score,
  least(1.0, 0.25 * ((CASE WHEN contains(lx, 'idiot') THEN 1 ELSE 0 END) + (CASE WHEN contains(lx, 'stupid') THEN 1 ELSE 0 END)
    + (CASE WHEN contains(lx, 'hate') THEN 1 ELSE 0 END) + (CASE WHEN contains(lx, 'kill') THEN 1 ELSE 0 END)
    + (CASE WHEN contains(lx, 'die') THEN 1 ELSE 0 END))) AS toxicity_score,
  contains(lx, 'buy followers') OR contains(lx, 'free robux') OR contains(lx, 'click my link') AS has_blocked_phrase
FROM s
