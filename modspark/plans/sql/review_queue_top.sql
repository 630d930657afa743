SELECT CAST(row_number() OVER (ORDER BY priority DESC, created_at, id) AS INTEGER) AS rank, id AS task_id, priority, created_at,
  coalesce(1.0 - CAST(ml_confidence AS DOUBLE), 0.5) AS display_risk,
  CASE WHEN priority >= 5 THEN 'critical' WHEN priority = 4 THEN 'high' WHEN priority = 3 THEN 'medium' ELSE 'low' END AS severity_label
FROM review_tasks WHERE NOT is_completed ORDER BY priority DESC, created_at, id LIMIT 50
