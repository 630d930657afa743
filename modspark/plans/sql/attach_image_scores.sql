WITH c AS (SELECT *, coalesce(image_url, media_urls[1]) AS url FROM {{content}}),
s AS (
  SELECT c.url, arg_max({'n': CAST(i.explicit_nudity AS DOUBLE), 'v': CAST(i.violence AS DOUBLE), 'w': i.weapons_detected},
                        (CAST(i.explicit_nudity AS DOUBLE), CAST(i.violence AS DOUBLE))) AS b
  FROM image_scans i JOIN mod_results r ON r.id = i.moderation_result_id JOIN c ON c.content_id = r.content_id
  WHERE c.url IS NOT NULL GROUP BY c.url
)
SELECT c.content_id, c.url AS analysed_url, s.b.n AS explicit_nudity, s.b.v AS image_violence, s.b.w AS weapons_detected
FROM c LEFT JOIN s ON s.url = c.url
