-- Highest event time among all rows that arrived strictly before each row.
WITH h AS (
  SELECT message_id, ingest_ts, sent_at,
    max(sent_at) OVER (ORDER BY ingest_ts, message_id, sent_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM chat_log
)
SELECT message_id, ingest_ts, sent_at, coalesce(sent_at < high - 10.0, false) AS is_late, high - sent_at AS lag_seconds FROM h
