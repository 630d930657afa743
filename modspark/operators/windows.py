"""Event-time windows, sessions, lateness and channel state over chat.

Windowed counts are ``groupBy`` aggregates over ``window()``, which Spark
combines map-side; sessions are gaps-and-islands over per-user positions, so
a hot user's sessions are formed by bounded partitions and aggregated
partially; lateness is a two-level running maximum over arrival buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modspark import policy
from modspark.operators import chat as C
from modspark.operators import sequence as S


def tumbling_counts(df: DataFrame, key: str, size_s: int = 60) -> DataFrame:
    """Messages and distinct users per key in epoch-aligned ``size_s`` windows."""
    w = F.window("event_ts", f"{size_s} seconds")
    return (df.groupBy(key, w.alias("w"))
              .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("user_id").alias("users"))
              .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "messages", "users"))


def sliding_counts(df: DataFrame, key: str, size_s: int = 300, slide_s: int = 60) -> DataFrame:
    """Messages per key in ``size_s`` windows starting every ``slide_s``."""
    w = F.window("event_ts", f"{size_s} seconds", f"{slide_s} seconds")
    return (df.groupBy(key, w.alias("w"))
              .agg(F.count(F.lit(1)).alias("messages"))
              .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "messages"))


def sessions(df: DataFrame, gap_s: int = 120) -> DataFrame:
    """Sessions per user: a gap of more than ``gap_s`` starts a new one.

    The session number of each message is a running count of session starts
    (two-level scan), and the session summary is a partial aggregate.
    """
    d = C.add_gap(C.add_positions(df))
    d = d.withColumn("_start", F.when(F.col("gap").isNull() | (F.col("gap") > gap_s), 1).otherwise(0)
                     .cast("long"))
    d = S.running_sum(d, "user_id", "pos_bucket", "pos", "_start", "session_no")
    return (d.groupBy("user_id", "session_no")
             .agg(F.min("event_ts").alias("session_start"), F.max("event_ts").alias("session_end"),
                  F.count(F.lit(1)).alias("messages"), F.count_distinct("channel_id").alias("channels"))
             .drop("session_no"))


def flag_late(rows: DataFrame, lateness_s: float = 10.0, bucket_s: int = 10) -> DataFrame:
    """Flag rows whose event time is more than ``lateness_s`` behind the highest
    event time of all rows that arrived before them (arrival order: ingest
    time, message id, event time). Late rows are kept and flagged.

    The running maximum is the max of (a) earlier arrival buckets, from a
    small per-bucket table, and (b) earlier rows of the same bucket.
    """
    b = rows.withColumn("_b", F.floor(F.unix_micros("ingest_ts") / F.lit(bucket_s * S.US)))
    per_bucket = b.groupBy("_b").agg(F.max("sent_at").alias("_bm"))
    before = (per_bucket.select("_b", F.max("_bm").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior")))
    inner = Window.partitionBy("_b").orderBy("ingest_ts", "message_id", "sent_at") \
                  .rowsBetween(Window.unboundedPreceding, -1)
    out = (b.withColumn("_in", F.max("sent_at").over(inner))
            .join(before, "_b", "left")
            .withColumn("_high", F.greatest("_in", "_prior")))
    return out.select("message_id", "ingest_ts", "sent_at",
                      F.coalesce(F.col("sent_at") < F.col("_high") - F.lit(lateness_s), F.lit(False))
                       .alias("is_late"),
                      (F.col("_high") - F.col("sent_at")).alias("lag_seconds"))


def channel_states(df: DataFrame, size_s: int = 60,
                   baseline: float = policy.CHANNEL_BASELINE_RATE,
                   spike: float = policy.CHANNEL_SPIKE_RATE) -> DataFrame:
    """Per channel and window: active users, rate, raid and spam-wave flags.

    ``df`` carries the chat signals (:func:`modspark.operators.chat.add_signals`).
    """
    w = F.window("event_ts", f"{size_s} seconds")
    spam = (F.col("spam_score") > 0.8) | F.col("has_blocked_phrase")
    g = (df.groupBy("channel_id", w.alias("w"))
           .agg(F.count(F.lit(1)).alias("_n"), F.count_distinct("user_id").alias("active_users"),
                F.count_if(spam).alias("spam_messages")))
    rate = F.col("_n").cast("double") / F.lit(float(size_s))
    return g.select("channel_id", F.col("w.start").alias("window_start"), "active_users",
                    rate.alias("message_rate"), "spam_messages",
                    (rate > F.lit(spike)).alias("is_raid"),
                    ((rate > F.lit(baseline)) & (F.col("spam_messages") * 2 >= F.col("_n")))
                    .alias("is_spam_wave"))


def user_window_stats(df: DataFrame, window_s: int = 300, burst_window_s: int = 5,
                      burst_limit: int = 50) -> DataFrame:
    """Per user and tumbling window: volume, violations, channels, repeats,
    rate, peak velocity, and whether some ``burst_window_s`` slot inside it
    holds more than ``burst_limit`` messages."""
    violation = ((F.col("spam_score") > 0.8) | (F.col("toxicity_score") > 0.85)
                 | F.col("has_blocked_phrase"))
    slot = F.floor(F.col("t_us") / F.lit(burst_window_s * S.US))
    win = F.floor(F.col("t_us") / F.lit(window_s * S.US))
    per_slot = (df.withColumn("_w", win).withColumn("_s", slot)
                  .groupBy("user_id", "_w", "_s").agg(F.count(F.lit(1)).alias("_sn"))
                  .groupBy("user_id", "_w").agg((F.max("_sn") > burst_limit).alias("over_limit")))
    g = (df.withColumn("_w", win)
           .groupBy("user_id", "_w")
           .agg(F.count(F.lit(1)).alias("messages"), F.count_if(violation).alias("violations"),
                F.count_distinct("channel_id").alias("channels"),
                F.count_if(F.col("service_repeat")).alias("repeats"),
                F.max("velocity").alias("peak_velocity")))
    return (g.join(per_slot, ["user_id", "_w"])
             .select("user_id", F.timestamp_micros(F.col("_w") * F.lit(window_s * S.US)).alias("window_start"),
                     "messages", "violations", "channels", "repeats",
                     (F.col("messages").cast("double") / F.lit(float(window_s))).alias("rate"),
                     "peak_velocity", "over_limit"))
