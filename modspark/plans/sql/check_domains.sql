SELECT 'model_scores' AS table_name, id AS row_id, c || ':range' AS "check"
FROM (UNPIVOT (SELECT id, CAST(toxicity AS DOUBLE) toxicity, CAST(spam_probability AS DOUBLE) spam_probability,
                      CAST(hate_speech AS DOUBLE) hate_speech, CAST(harassment AS DOUBLE) harassment, CAST(violence AS DOUBLE) violence,
                      CAST(adult_content AS DOUBLE) adult_content, CAST(confidence AS DOUBLE) confidence FROM model_scores)
      ON toxicity, spam_probability, hate_speech, harassment, violence, adult_content, confidence INTO NAME c VALUE v)
WHERE v < 0 OR v > 1
UNION ALL SELECT 'model_scores', id, 'sentiment:range' FROM model_scores WHERE sentiment < -1 OR sentiment > 1
UNION ALL SELECT 'mod_results', id, 'decision:enum' FROM mod_results
  WHERE decision IS NULL OR decision NOT IN ('pending', 'in_review', 'approved', 'rejected', 'escalated', 'quarantined')
UNION ALL SELECT 'mod_results', id, 'severity:range' FROM mod_results WHERE severity < 0 OR severity > 4
UNION ALL SELECT 'mod_results', id, 'combined_risk_score:range' FROM mod_results WHERE combined_risk_score < 0 OR combined_risk_score > 1
UNION ALL SELECT 'posts', content_id, 'content_type:enum' FROM posts
  WHERE content_type IS NULL OR content_type NOT IN ('forum_post', 'image', 'profile', 'live_chat', 'video', 'audio')
UNION ALL SELECT 'accounts', id, 'risk_level:enum' FROM accounts
  WHERE risk_level IS NULL OR risk_level NOT IN ('trusted', 'normal', 'watch', 'restricted', 'banned')
