"""Chat jobs: signals, per-user history, decisions, windows and channel state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modspark.operators import chat as C
from modspark.operators import windows as W
from modspark.plans.common import stored
from modspark.sources.tables import CHAT_CORE, chat_messages, read_table


def chat_message_signals(spark: SparkSession, base: str) -> DataFrame:
    """Service-profile spam, toxicity and blocked-phrase signals per message."""
    df = C.add_signals(C.prepare(chat_messages(spark, base, CHAT_CORE)))
    return df.select("message_id", "spam_score", "toxicity_score", "has_blocked_phrase")


def chat_trailing_counts(spark: SparkSession, base: str) -> DataFrame:
    """Each user's messages in the trailing minute and five minutes."""
    df = C.add_trailing_counts(C.prepare(chat_messages(spark, base, CHAT_CORE)))
    return df.select("message_id", "user_id", "count_1m", "count_5m")


def chat_rate_limits(spark: SparkSession, base: str) -> DataFrame:
    """Eleventh and later messages in a trailing minute or a clock minute."""
    df = C.add_minute_rank(C.add_trailing_counts(C.prepare(chat_messages(spark, base, CHAT_CORE))))
    return df.select("message_id", (F.col("count_1m") > 10).alias("trailing_limited"),
                     (F.col("minute_rank") > 10).alias("minute_limited"))


def chat_repeat_flags(spark: SparkSession, base: str) -> DataFrame:
    """Repeated texts per user under both profiles, and distinct hashes so far."""
    df = C.positioned(chat_messages(spark, base, CHAT_CORE), C.add_hashes)
    df = C.add_service_repeats(C.add_windowed_repeats(df))
    return df.select("message_id", "service_hash", "service_repeat", "windowed_repeat",
                     "distinct_hashes")


def chat_burst_flags(spark: SparkSession, base: str) -> DataFrame:
    """Users sending faster than two messages per second over their last ten."""
    df = C.add_trailing_counts(C.positioned(chat_messages(spark, base, CHAT_CORE)))
    return C.add_burst(df).select("message_id", "is_burst")


def message_velocity(spark: SparkSession, base: str) -> DataFrame:
    """Exponentially smoothed message velocity of each user at every message."""
    df = C.add_gap(C.positioned(chat_messages(spark, base, CHAT_CORE)))
    return C.add_velocity(df).select("message_id", "velocity", "prev_velocity")


def moderate_chat_service(spark: SparkSession, base: str) -> DataFrame:
    """Decide every chat message with the service profile."""
    return C.moderate_chat(chat_messages(spark, base, CHAT_CORE), "service")


def moderate_chat_windowed(spark: SparkSession, base: str) -> DataFrame:
    """Decide every chat message with the windowed profile."""
    return C.moderate_chat(chat_messages(spark, base, CHAT_CORE), "windowed")


def tumbling_counts(spark: SparkSession, base: str, size_s: int = 60) -> DataFrame:
    """Messages and distinct users per channel in epoch-aligned windows."""
    return W.tumbling_counts(C.prepare(chat_messages(spark, base, CHAT_CORE)), "channel_id", size_s)


def sliding_counts(spark: SparkSession, base: str, size_s: int = 300, slide_s: int = 60) -> DataFrame:
    """Messages per user in overlapping windows."""
    return W.sliding_counts(C.prepare(chat_messages(spark, base, CHAT_CORE)), "user_id", size_s, slide_s)


def chat_sessions(spark: SparkSession, base: str, gap_s: int = 120) -> DataFrame:
    """Per-user chat sessions separated by more than ``gap_s`` of silence."""
    return W.sessions(C.prepare(chat_messages(spark, base, CHAT_CORE)), gap_s)


def late_arrivals(spark: SparkSession, base: str, lateness_s: float = 10.0) -> DataFrame:
    """Rows arriving more than ``lateness_s`` behind the highest event time seen."""
    return W.flag_late(read_table(spark, base, "chat_log"), lateness_s)


def channel_states(spark: SparkSession, base: str, size_s: int = 60) -> DataFrame:
    """Per channel and window: active users, rate, raid and spam-wave flags,
    written as a snapshot table."""
    states = W.channel_states(C.add_signals(C.prepare(chat_messages(spark, base, CHAT_CORE))), size_s)
    return stored(states, "channel_states")


def user_window_stats(spark: SparkSession, base: str, window_s: int = 300) -> DataFrame:
    """Per user and window: messages, violations, channels, repeats, velocity."""
    df = C.add_velocity(C.add_gap(C.positioned(chat_messages(spark, base, CHAT_CORE), C.service_text)))
    return W.user_window_stats(C.add_service_repeats(df), window_s)
