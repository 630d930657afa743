WITH s AS (
  SELECT m.moderation_result_id, CAST(m.toxicity AS DOUBLE) AS tox, CAST(m.spam_probability AS DOUBLE) AS spam,
    CAST(m.hate_speech AS DOUBLE) AS hate, CAST(m.harassment AS DOUBLE) AS har, CAST(m.violence AS DOUBLE) AS vio,
    CAST(m.adult_content AS DOUBLE) AS adult, CAST(m.confidence AS DOUBLE) AS conf,
    CAST(i.explicit_nudity AS DOUBLE) AS nud, CAST(i.violence AS DOUBLE) AS ivio, i.weapons_detected AS weap
  FROM model_scores m LEFT JOIN image_scans i ON i.moderation_result_id = m.moderation_result_id
), r AS (
  SELECT moderation_result_id,
    list_filter([CASE WHEN tox >= 0.7 THEN 'harassment' END, CASE WHEN spam >= 0.8 THEN 'spam' END,
                 CASE WHEN hate >= 0.6 THEN 'hate_speech' END, CASE WHEN har >= 0.65 THEN 'harassment' END,
                 CASE WHEN vio >= 0.7 THEN 'violence' END, CASE WHEN adult >= 0.75 THEN 'adult_content' END,
                 CASE WHEN nud >= 0.7 THEN 'adult_content' END, CASE WHEN ivio >= 0.7 THEN 'violence' END,
                 CASE WHEN weap THEN 'violence' END], lambda v: v IS NOT NULL) AS v,
    greatest(0, CASE WHEN tox >= 0.7 THEN 2 ELSE 0 END, CASE WHEN spam >= 0.8 THEN 1 ELSE 0 END,
             CASE WHEN hate >= 0.6 THEN 3 ELSE 0 END, CASE WHEN har >= 0.65 THEN 2 ELSE 0 END,
             CASE WHEN vio >= 0.7 THEN 3 ELSE 0 END, CASE WHEN adult >= 0.75 THEN 2 ELSE 0 END,
             CASE WHEN nud >= 0.7 THEN 3 ELSE 0 END, CASE WHEN ivio >= 0.7 THEN 3 ELSE 0 END,
             CASE WHEN weap THEN 2 ELSE 0 END) AS severity,
    coalesce(conf < 0.5, false) OR coalesce(abs(tox - 0.7) < 0.1, false) OR coalesce(abs(hate - 0.6) < 0.1, false)
      OR coalesce(abs(har - 0.65) < 0.1, false) AS needs_review
  FROM s
)
SELECT moderation_result_id, list_sort(list_distinct(v)) AS violations, severity, needs_review FROM r
