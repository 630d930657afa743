WITH c AS (SELECT * FROM {{content}}), l AS (SELECT content_id, max(received_at) AS updated_at FROM posts GROUP BY 1)
SELECT c.content_id, c.user_id, c.content_type, c.text_content, c.image_url, coalesce(c.media_urls, []) AS media_urls,
  c.created_at, 'pending' AS status, c.received_at AS received_first, l.updated_at
FROM c JOIN l USING (content_id)
