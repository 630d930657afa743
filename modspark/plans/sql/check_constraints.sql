WITH u AS (
  SELECT 'unique:accounts.id' AS test, coalesce(sum(n), 0) AS failing FROM (SELECT count(*) n FROM accounts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'unique:accounts.username', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM accounts WHERE username IS NOT NULL GROUP BY username HAVING count(*) > 1)
  UNION ALL SELECT 'unique:posts.content_id', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM posts WHERE content_id IS NOT NULL GROUP BY content_id HAVING count(*) > 1)
  UNION ALL SELECT 'unique:mod_results.id', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM mod_results WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'unique:review_tasks.id', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM review_tasks WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'not_null:accounts.id', count(*) FILTER (WHERE id IS NULL) FROM accounts
  UNION ALL SELECT 'not_null:accounts.username', count(*) FILTER (WHERE username IS NULL) FROM accounts
  UNION ALL SELECT 'not_null:posts.content_id', count(*) FILTER (WHERE content_id IS NULL) FROM posts
  UNION ALL SELECT 'not_null:posts.user_id', count(*) FILTER (WHERE user_id IS NULL) FROM posts
  UNION ALL SELECT 'not_null:mod_results.id', count(*) FILTER (WHERE id IS NULL) FROM mod_results
  UNION ALL SELECT 'not_null:mod_results.content_id', count(*) FILTER (WHERE content_id IS NULL) FROM mod_results
  UNION ALL SELECT 'not_null:review_tasks.id', count(*) FILTER (WHERE id IS NULL) FROM review_tasks
  UNION ALL SELECT 'relationship:posts.user_id', count(*) FROM posts p WHERE p.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = p.user_id)
)
SELECT test, CAST(failing AS BIGINT) AS failing, failing = 0 AS passed FROM u
