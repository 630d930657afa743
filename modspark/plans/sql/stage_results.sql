SELECT r.id AS result_id, r.content_id, r.decision, r.tier_processed, r.severity,
  CAST(len(r.violations) AS INTEGER) AS violation_count,
  r.decision = 'approved' AS is_approved, r.decision = 'rejected' AS is_rejected, r.decision = 'escalated' AS is_escalated,
  CAST(s.toxicity AS DOUBLE) AS toxicity, CAST(s.spam_probability AS DOUBLE) AS spam_probability,
  CAST(s.confidence AS DOUBLE) AS ml_confidence, CAST(i.explicit_nudity AS DOUBLE) AS explicit_nudity,
  r.processing_time_ms, date_trunc('hour', r.created_at AT TIME ZONE 'UTC') AS decision_hour,
  CAST(r.created_at AT TIME ZONE 'UTC' AS DATE) AS decision_date
FROM mod_results r
LEFT JOIN model_scores s ON s.moderation_result_id = r.id
LEFT JOIN image_scans i ON i.moderation_result_id = r.id
