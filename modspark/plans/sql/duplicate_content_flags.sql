-- First post of each exact text (MD5 of the unchanged text, null as empty),
-- ordered by arrival then id; every later post with that hash is a duplicate.
WITH c AS (SELECT * FROM {{content}}), h AS (
  SELECT *, md5(coalesce(text_content, '')) AS text_md5 FROM c
), f AS (
  SELECT *, first_value(content_id) OVER (PARTITION BY text_md5 ORDER BY received_at, content_id) AS first_content_id FROM h
)
SELECT content_id, text_md5, content_id <> first_content_id AS is_duplicate, first_content_id FROM f
