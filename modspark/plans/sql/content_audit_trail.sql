SELECT content_id, CAST(row_number() OVER (PARTITION BY content_id ORDER BY happened_at, event, source_id) AS INT) AS position,
  happened_at, event, source_id, actor, outcome
FROM (
  SELECT content_id, min(received_at) AS happened_at, 'received' AS event, content_id AS source_id, NULL AS actor, NULL AS outcome FROM posts GROUP BY content_id
  UNION ALL SELECT content_id, created_at, 'decided', id, moderator_id, decision FROM mod_results
  UNION ALL SELECT content_id, created_at, 'violation', id, NULL, action_taken FROM violations_log WHERE content_id IS NOT NULL
  UNION ALL SELECT content_id, created_at, 'task_created', id, NULL, NULL FROM review_tasks
  UNION ALL SELECT content_id, assigned_at, 'task_assigned', id, assigned_to, NULL FROM review_tasks WHERE assigned_at IS NOT NULL
  UNION ALL SELECT content_id, completed_at, 'task_completed', id, NULL, NULL FROM review_tasks WHERE completed_at IS NOT NULL
  UNION ALL SELECT content_id, created_at, 'reviewed', id, moderator_id, decision FROM review_verdicts)
