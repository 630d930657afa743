WITH p AS ({{profiles}}), c AS (SELECT * FROM {{content}})
SELECT c.content_id, 'approved' AS decision, 'tier1_fast' AS tier, 0 AS severity, 0.0 AS risk
FROM c JOIN p ON p.user_id = c.user_id
WHERE p.risk_level = 'trusted' AND c.image_url IS NULL AND coalesce(len(c.media_urls), 0) = 0 AND NOT p.is_bursting
