WITH decisions AS (
  SELECT content_id, coalesce(decision_source = 'tier3_human', false) AS human, created_at, false AS verdict, id,
    CASE WHEN decision = 'rejected' AND appeal_result = 'overturned' THEN 'approved' ELSE decision END AS status FROM mod_results
  UNION ALL SELECT content_id, true, created_at, true, id, decision FROM review_verdicts
), last AS (
  SELECT * FROM decisions QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY human DESC, created_at DESC, verdict DESC, id DESC) = 1
)
SELECT p.content_id, coalesce(last.status, 'pending') AS status, last.id AS source_id, last.created_at AS decided_at
FROM (SELECT DISTINCT content_id FROM posts) p LEFT JOIN last USING (content_id)
