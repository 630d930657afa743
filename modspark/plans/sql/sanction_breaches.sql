WITH verdicts AS (
  SELECT v.id, t.user_id, epoch_us(v.created_at) AS since, v.* EXCLUDE (id, created_at) FROM review_verdicts v JOIN (SELECT DISTINCT id, user_id FROM review_tasks) t ON t.id = v.task_id
), sanctions AS (
  SELECT id, user_id, since, false AS banned, since + mute_duration_hours * 3600000000 AS until FROM verdicts WHERE user_muted
  UNION ALL SELECT id, user_id, since, true, since + ban_duration_days * 86400000000 FROM verdicts WHERE user_banned
), items AS (
  SELECT 'post' AS source, content_id AS item_id, user_id, epoch_us(created_at) AS t FROM posts
  UNION ALL SELECT 'chat', message_id, user_id, CAST(round(sent_at * 1e6) AS BIGINT) FROM chat_log
)
SELECT source, item_id, user_id, bool_or(banned) AS banned, arg_max(id, (since, id)) AS verdict_id
FROM items JOIN sanctions USING (user_id) WHERE t >= since AND (until IS NULL OR t < until) GROUP BY ALL
