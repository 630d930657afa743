-- Accounts joined by chains of links; two accounts are linked if both posted two of the same texts.
WITH RECURSIVE posted AS (
  SELECT DISTINCT user_id, array_to_string(tokens, ' ') AS text
  FROM (SELECT user_id, regexp_extract_all(lower(text_content), '[\p{L}\p{N}]+') AS tokens FROM posts WHERE user_id IS NOT NULL)
  WHERE len(tokens) >= 5),
link AS (
  SELECT x.user_id AS a, y.user_id AS b FROM posted x JOIN posted y ON x.text = y.text AND x.user_id <> y.user_id
  GROUP BY ALL HAVING count(*) >= 2),
reach AS (SELECT a, b FROM link UNION SELECT r.a, l.b FROM reach r JOIN link l ON r.b = l.a),
network AS (SELECT a AS user_id, min(b) AS network_id FROM reach GROUP BY a),  -- an account reaches itself through its link
texts AS (SELECT *, count(*) OVER (PARTITION BY network_id, text) AS accounts FROM posted JOIN network USING (user_id))
SELECT user_id, network_id,
       (SELECT count(*) FROM network n WHERE n.network_id = t.network_id) AS network_accounts,
       count(*) FILTER (accounts > 1) AS shared_texts
FROM texts t GROUP BY user_id, network_id
