SELECT * EXCLUDE (rn) FROM (
  SELECT content_id, id, decision, decision_source, severity, violations, combined_risk_score, processing_time_ms,
    tier_processed, moderator_id, notes, is_appealed, appeal_result, created_at,
    row_number() OVER (PARTITION BY content_id ORDER BY created_at DESC, id DESC) AS rn
  FROM mod_results) WHERE rn = 1
