SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank, id, message_id, decision,
  processing_time_ms, created_at
FROM chat_decisions ORDER BY created_at DESC, id DESC LIMIT 100
