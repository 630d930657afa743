-- Evaluated at 2026-03-02 00:00 UTC.
WITH c AS (SELECT * FROM {{content}}),
st AS (SELECT t.priority, CASE WHEN t.completed_at IS NOT NULL THEN t.completed_at <= t.sla_deadline WHEN TIMESTAMPTZ '2026-03-02 00:00:00+00' > t.sla_deadline THEN false END AS met
       FROM review_tasks t LEFT JOIN review_verdicts v ON v.task_id = t.id)
SELECT 'content_processed' AS metric, 'decision=' || coalesce(r.decision, '') || ',content_type=' || coalesce(c.content_type, '') AS labels, CAST(count(*) AS DOUBLE) AS value
  FROM mod_results r JOIN c ON c.content_id = r.content_id GROUP BY r.decision, c.content_type
UNION ALL SELECT 'ml_inferences', 'model=text', count(*) FROM model_scores
UNION ALL SELECT 'violations', 'violation_type=' || v, count(*) FROM (SELECT unnest(violations) AS v FROM mod_results) GROUP BY v
UNION ALL SELECT 'chat_messages', 'decision=' || coalesce(decision, ''), count(*) FROM chat_decisions GROUP BY decision
UNION ALL SELECT 'queue_depth', 'priority=' || coalesce(CAST(priority AS VARCHAR), ''), count(*) FROM review_tasks WHERE NOT is_completed GROUP BY priority
UNION ALL SELECT 'sla_compliance', 'priority=' || coalesce(CAST(priority AS VARCHAR), ''),
  CASE WHEN count(*) FILTER (WHERE met IS NOT NULL) = 0 THEN 100.0 ELSE 100.0 * count(*) FILTER (WHERE met) / count(*) FILTER (WHERE met IS NOT NULL) END
  FROM st GROUP BY priority
UNION ALL SELECT 'active_users', '', count(DISTINCT user_id) FROM c WHERE created_at >= TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 1 HOUR AND created_at <= TIMESTAMPTZ '2026-03-02 00:00:00+00'
