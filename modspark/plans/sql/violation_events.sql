WITH c AS (SELECT * FROM {{content}}),
e AS (SELECT r.id AS result_id, r.content_id, r.severity, r.created_at, unnest(r.violations) AS violation_type,
        generate_subscripts(r.violations, 1) - 1 AS position
      FROM mod_results r WHERE r.decision = 'rejected' AND len(r.violations) > 0)
SELECT e.result_id, CAST(e.position AS INTEGER) AS position, c.user_id, e.content_id, e.violation_type, e.severity,
  'content_rejected' AS action_taken, e.created_at
FROM e LEFT JOIN c ON c.content_id = e.content_id
