-- Arrivals without a decision from a day before to a minute after; those of the last minute still wait.
WITH rows AS (SELECT message_id, ingest_ts, min(channel_id) AS channel_id FROM chat_log
              WHERE message_id IS NOT NULL AND ingest_ts IS NOT NULL GROUP BY message_id, ingest_ts),
arrivals AS (SELECT * FROM (SELECT *, lag(ingest_ts) OVER (PARTITION BY message_id ORDER BY ingest_ts) AS before FROM rows)
             WHERE before IS NULL OR before < ingest_ts - INTERVAL 24 HOURS)
SELECT message_id, ingest_ts AS arrived_at, channel_id FROM arrivals a
WHERE ingest_ts <= (SELECT max(ingest_ts) FROM chat_log) - INTERVAL 60 SECONDS
  AND NOT EXISTS (SELECT 1 FROM chat_decisions d WHERE d.message_id = a.message_id
                  AND d.created_at >= a.ingest_ts - INTERVAL 24 HOURS AND d.created_at <= a.ingest_ts + INTERVAL 60 SECONDS)
