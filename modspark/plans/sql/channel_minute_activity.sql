-- Evaluated at the newest stored chat decision, over one hour.
SELECT date_trunc('minute', created_at AT TIME ZONE 'UTC') AS minute, channel_id, count(*) AS messages
FROM chat_decisions WHERE created_at >= (SELECT max(created_at) FROM chat_decisions) - INTERVAL 1 HOUR AND created_at <= (SELECT max(created_at) FROM chat_decisions) GROUP BY 1, 2
