WITH m AS (SELECT * FROM {{chat}}),
d AS (SELECT message_id, arg_min({'decision': decision, 'severity': severity}, (created_at, id)) AS x FROM chat_decisions GROUP BY 1)
SELECT m.message_id, m.user_id, m.channel_id, m.text, CAST(round(m.sent_at * 1000) AS BIGINT) AS event_time_ms,
  make_timestamp(CAST(round(m.sent_at * 1000000) AS BIGINT)) AS created_at,
  CAST(date_trunc('month', make_timestamp(CAST(round(m.sent_at * 1000000) AS BIGINT))) AS DATE) AS month,
  d.x.decision AS decision, d.x.severity AS severity
FROM m LEFT JOIN d USING (message_id)
