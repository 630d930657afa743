WITH c AS (SELECT content_id, coalesce(text_content, '') AS x, lower(coalesce(text_content, '')) AS l FROM {{content}}),
h AS (
  SELECT content_id, x,
    (contains(l, 'hate')::INT + contains(l, 'stupid')::INT + contains(l, 'idiot')::INT + contains(l, 'moron')::INT + contains(l, 'loser')::INT) AS tox,
    (contains(l, 'buy now')::INT + contains(l, 'click here')::INT + contains(l, 'free')::INT + contains(l, '$$$')::INT + contains(l, 'limited time')::INT) AS spam,
    (contains(l, 'you should')::INT + contains(l, 'you are a')::INT + contains(l, 'people like you')::INT) AS har,
    (contains(l, 'kill')::INT + contains(l, 'hurt')::INT + contains(l, 'attack')::INT + contains(l, 'fight')::INT + contains(l, 'destroy')::INT) AS vio,
    (contains(l, 'good')::INT + contains(l, 'great')::INT + contains(l, 'love')::INT + contains(l, 'happy')::INT + contains(l, 'wonderful')::INT) AS p,
    (contains(l, 'bad')::INT + contains(l, 'hate')::INT + contains(l, 'sad')::INT + contains(l, 'terrible')::INT + contains(l, 'awful')::INT) AS n
  FROM c
)
SELECT content_id,
  CASE WHEN x = '' THEN 0.0 ELSE least(1.0, tox * 0.2) END AS toxicity,
  CASE WHEN x = '' THEN 0.0 ELSE least(1.0, spam * 0.25) END AS spam_probability,
  0.0 AS hate_speech,
  CASE WHEN x = '' THEN 0.0 ELSE least(1.0, har * 0.3) END AS harassment,
  CASE WHEN x = '' THEN 0.0 ELSE least(1.0, vio * 0.25) END AS violence,
  0.0 AS adult_content,
  CASE WHEN x = '' OR p + n = 0 THEN 0.0 ELSE (p - n) / (p + n) END AS sentiment,
  CASE WHEN x = '' THEN 0.0 ELSE least(0.95, 0.5 + length(x) / 1000.0) END AS confidence
FROM h
