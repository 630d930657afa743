WITH gone AS (SELECT DISTINCT id FROM accounts WHERE NOT is_active),
content AS (SELECT DISTINCT content_id AS id FROM posts WHERE user_id IN (FROM gone)),
results AS (SELECT DISTINCT id FROM mod_results WHERE content_id IN (FROM content)),
tasks AS (SELECT DISTINCT id FROM review_tasks WHERE user_id IN (FROM gone) OR content_id IN (FROM content)),
marked AS (
  SELECT 'accounts' AS table_name, id IN (FROM gone) AS erased, false AS names FROM accounts
  UNION ALL SELECT 'reputations', user_id IN (FROM gone), false FROM reputations
  UNION ALL SELECT 'posts', content_id IN (FROM content), false FROM posts
  UNION ALL SELECT 'chat_log', user_id IN (FROM gone), list_has_any(mentions, (SELECT list(id) FROM gone)) FROM chat_log
  UNION ALL SELECT 'mod_results', content_id IN (FROM content), moderator_id IN (FROM gone) FROM mod_results
  UNION ALL SELECT 'model_scores', moderation_result_id IN (FROM results), false FROM model_scores
  UNION ALL SELECT 'image_scans', moderation_result_id IN (FROM results), false FROM image_scans
  UNION ALL SELECT 'violations_log', user_id IN (FROM gone), false FROM violations_log
  UNION ALL SELECT 'review_tasks', id IN (FROM tasks), assigned_to IN (FROM gone) FROM review_tasks
  UNION ALL SELECT 'review_verdicts', content_id IN (FROM content) OR task_id IN (FROM tasks), moderator_id IN (FROM gone) FROM review_verdicts
  UNION ALL SELECT 'chat_decisions', user_id IN (FROM gone), false FROM chat_decisions)
SELECT table_name, count(*) FILTER (erased IS NOT TRUE) AS kept_rows, count(*) FILTER (erased) AS erased_rows,
  count(*) FILTER (erased IS NOT TRUE AND names) AS changed_rows
FROM marked GROUP BY table_name
