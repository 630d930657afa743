WITH c AS (SELECT * FROM {{content}})
SELECT content_id, user_id, content_type, coalesce(text_content, '') AS text_content,
  CAST(length(coalesce(text_content, '')) AS INTEGER) AS text_length,
  image_url IS NOT NULL OR coalesce(len(media_urls), 0) > 0 AS has_media,
  CAST(coalesce(len(media_urls), 0) AS INTEGER) AS media_count,
  created_at, date_trunc('hour', created_at AT TIME ZONE 'UTC') AS created_hour,
  CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS created_date
FROM c WHERE created_at IS NOT NULL
