"""Columns and types of the moderation tables, one DDL string each."""

SCHEMAS = {
    "accounts": (
        "id string, username string, email string, is_active boolean, is_verified boolean, risk_level string, is_muted "
        "boolean, muted_until timestamp, is_banned boolean, banned_until timestamp, ban_reason string, "
        "rate_limit_multiplier decimal(3,2), created_at timestamp, last_active timestamp, updated_at timestamp"
    ),
    "reputations": (
        "id string, user_id string, overall_score decimal(5,2), content_quality decimal(5,2), community_standing "
        "decimal(5,2), account_age_factor decimal(5,2), total_posts int, approved_posts int, rejected_posts int, "
        "approval_rate decimal(5,4), posts_last_hour int, posts_last_day int, posts_last_week int, total_violations "
        "int, violations_last_30_days int, last_violation timestamp, last_updated timestamp"
    ),
    "posts": (
        "content_id string, content_type string, user_id string, text_content string, image_url string, media_urls "
        "array<string>, metadata map<string,string>, created_at timestamp, received_at timestamp"
    ),
    "chat_log": (
        "message_id string, user_id string, channel_id string, game_id string, text string, mentions array<string>, "
        "sent_at double, ingest_ts timestamp"
    ),
    "inbound_records": (
        "key string, value string, topic string, partition int, offset long, `timestamp` timestamp"
    ),
    "mod_results": (
        "id string, content_id string, decision string, decision_source string, severity int, violations array<string>, "
        "combined_risk_score decimal(5,4), processing_time_ms int, tier_processed string, moderator_id string, notes "
        "string, is_appealed boolean, appeal_result string, created_at timestamp"
    ),
    "model_scores": (
        "id string, moderation_result_id string, toxicity decimal(5,4), spam_probability decimal(5,4), hate_speech "
        "decimal(5,4), harassment decimal(5,4), violence decimal(5,4), adult_content decimal(5,4), sentiment "
        "decimal(5,4), confidence decimal(5,4), created_at timestamp"
    ),
    "image_scans": (
        "id string, moderation_result_id string, moderation_labels array<struct<Name:string,Confidence:double>>, "
        "faces_detected int, text_detected array<string>, explicit_nudity decimal(5,4), violence decimal(5,4), "
        "weapons_detected boolean, celebrities_detected array<string>, created_at timestamp"
    ),
    "violations_log": (
        "id string, user_id string, violation_type string, severity int, content_id string, action_taken string, "
        "created_at timestamp"
    ),
    "review_tasks": (
        "id string, content_id string, content_type string, text_preview string, image_urls array<string>, user_id "
        "string, username string, priority int, sla_deadline timestamp, escalation_reason string, detected_violations "
        "array<string>, ml_confidence decimal(5,4), assigned_to string, assigned_at timestamp, is_completed boolean, "
        "is_escalated boolean, created_at timestamp, completed_at timestamp"
    ),
    "review_verdicts": (
        "id string, task_id string, content_id string, moderator_id string, decision string, severity int, "
        "confirmed_violations array<string>, notes string, action_taken string, user_warning_issued boolean, user_muted "
        "boolean, mute_duration_hours int, user_banned boolean, ban_duration_days int, decision_time_seconds int, "
        "created_at timestamp"
    ),
    "chat_decisions": (
        "id string, message_id string, user_id string, channel_id string, decision string, severity int, violations "
        "array<string>, spam_score decimal(5,4), toxicity_score decimal(5,4), processing_time_ms int, "
        "user_message_count_1m int, user_message_count_5m int, is_rate_limited boolean, is_repeat_message boolean, "
        "is_burst_detected boolean, created_at timestamp"
    ),
}
