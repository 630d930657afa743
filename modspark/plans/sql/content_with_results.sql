WITH c AS (SELECT * FROM {{content}} WHERE created_at IS NOT NULL)
SELECT c.content_id, r.id AS result_id, c.user_id, c.content_type,
  date_trunc('hour', c.created_at AT TIME ZONE 'UTC') AS created_hour, r.decision, a.risk_level AS user_risk_level,
  (epoch_us(r.created_at) - epoch_us(c.created_at)) / 1000000.0 AS total_processing_seconds
FROM c LEFT JOIN mod_results r ON r.content_id = c.content_id LEFT JOIN accounts a ON a.id = c.user_id
