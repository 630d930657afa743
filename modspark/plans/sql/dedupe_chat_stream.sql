SELECT message_id, user_id, channel_id, text, sent_at, ingest_ts FROM {{chat}}
