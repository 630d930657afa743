"""Merges and writes: account, content, task and reputation upserts, chat
storage, mart refresh and snapshot writes.

Plain Parquet has no MERGE, so every upsert is a DataFrame merge (full outer
join on the key plus ``coalesce``) written as a new snapshot, or an overwrite
of just the partitions that changed (dynamic partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modspark.sources.tables import POST_TIEBREAK, first_copy


# Tasks that write a mart: many small partitions, which one task would write in turn.
MART_TASKS = 16


def write_mart(df: DataFrame, path: str, hour: str = "metric_hour") -> None:
    """Write a mart as a new table at ``path``, partitioned by hour, over several tasks."""
    df.repartition(MART_TASKS, hour).write.mode("errorifexists").partitionBy(hour).parquet(path)


def replace_hours(df: DataFrame, path: str, hour: str = "metric_hour") -> None:
    """Replace the hours of the mart at ``path`` that ``df`` has; files of others stay untouched."""
    (df.repartition(MART_TASKS, hour).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(hour).parquet(path))


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a new table at ``path`` (a folder of this run).

    Partitioned writes use the rebalance hint rather than a repartition on the
    partition columns: AQE then splits a partition value that holds a large
    share of the rows (a busy month) over several tasks and files, and merges
    small ones.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    # The folder is new, so a plain create-only write suffices; an overwrite
    # would go through dynamic partition overwrite (staging and a rename per
    # partition) under the session's settings.
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def upsert_users(accounts: DataFrame, posts: DataFrame, as_of: Column) -> DataFrame:
    """Merge the authors of content events into the account table."""
    seen = posts.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("id")).distinct() \
                .withColumn("_seen", F.lit(True))
    m = accounts.join(seen, "id", "full")
    seen_now = F.coalesce(F.col("_seen"), F.lit(False))
    keep_or = lambda c, default: F.when(seen_now, F.coalesce(F.col(c), default)).otherwise(F.col(c))
    return m.select(
        "id",
        F.when(seen_now, F.concat(F.lit("user_"), F.substring("id", 1, 8))).otherwise(F.col("username"))
         .alias("username"),
        "email",
        keep_or("is_active", F.lit(True)).alias("is_active"),
        keep_or("is_verified", F.lit(False)).alias("is_verified"),
        keep_or("risk_level", F.lit("normal")).alias("risk_level"),
        keep_or("is_muted", F.lit(False)).alias("is_muted"),
        "muted_until",
        keep_or("is_banned", F.lit(False)).alias("is_banned"),
        "banned_until", "ban_reason",
        keep_or("rate_limit_multiplier", F.lit(1.00).cast("decimal(3,2)")).alias("rate_limit_multiplier"),
        keep_or("created_at", as_of).alias("created_at"),
        "last_active",
        F.when(seen_now, as_of).otherwise(F.col("updated_at")).alias("updated_at"))


def content_rows(posts: DataFrame) -> DataFrame:
    """Content table rows of a batch of events: first copy wins per id."""
    first = first_copy(posts, "content_id", "received_at", POST_TIEBREAK)
    last = posts.groupBy("content_id").agg(F.max("received_at").alias("updated_at"))
    return (first.join(last, "content_id")
                 .select("content_id", "user_id", "content_type", "text_content", "image_url",
                         F.coalesce("media_urls", F.array().cast("array<string>")).alias("media_urls"),
                         "created_at", F.lit("pending").alias("status"),
                         F.col("received_at").alias("received_first"), "updated_at"))


def merge_content(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """First write of an id wins; a later copy only moves ``updated_at`` forward."""
    new = content_rows(batch)
    touched = new.select("content_id", F.col("updated_at").alias("_u"))
    kept = (existing.join(touched, "content_id", "left")
                    .withColumn("updated_at", F.greatest("updated_at", "_u")).drop("_u"))
    added = new.join(existing.select("content_id"), "content_id", "left_anti")
    return kept.unionByName(added)


def append_new(batch: DataFrame, path: str, key: str = "id") -> None:
    """Append the rows of ``batch`` whose key the table at ``path`` doesn't have.

    Only the new rows are written, one for each key; the same batch again adds
    nothing. The table is created if need be."""
    batch.sparkSession.createDataFrame([], batch.schema).write.mode("append").parquet(path)
    existing = batch.sparkSession.read.schema(batch.schema).parquet(path)
    new = batch.join(existing.select(key), key, "left_anti").dropDuplicates([key])
    new.select(batch.columns).write.mode("append").parquet(path)


def upsert_reputation(reputations: DataFrame, violations: DataFrame) -> DataFrame:
    """Replace score, violation total and timestamp of users with new violations."""
    b = violations.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max("created_at").alias("_last"), F.max("severity").alias("_max"))
    b = b.withColumn("_score", F.when(F.col("_max") == 4, F.lit(None).cast("double"))
                     .otherwise(F.greatest(F.lit(0.0), F.lit(100.0) - F.lit(10.0) * F.col("_n"))))
    m = reputations.join(b, "user_id", "full")
    in_b = F.col("_n").isNotNull()
    new = F.col("id").isNull() & in_b
    dec = lambda c: c.cast("decimal(5,2)")
    default = lambda c, v: F.when(new, v).otherwise(F.col(c))
    return m.select(
        F.coalesce("id", F.sha2(F.concat(F.lit("reputation|"), F.col("user_id")), 256)).alias("id"),
        "user_id",
        F.when(in_b, dec(F.coalesce(F.col("_score"), F.lit(50.0)))).otherwise(F.col("overall_score"))
         .alias("overall_score"),
        default("content_quality", dec(F.lit(50.0))).alias("content_quality"),
        default("community_standing", dec(F.lit(50.0))).alias("community_standing"),
        default("account_age_factor", dec(F.lit(0.0))).alias("account_age_factor"),
        *[default(c, F.lit(0)).alias(c) for c in ("total_posts", "approved_posts", "rejected_posts")],
        default("approval_rate", F.lit(1).cast("decimal(5,4)")).alias("approval_rate"),
        *[default(c, F.lit(0)).alias(c) for c in ("posts_last_hour", "posts_last_day", "posts_last_week")],
        F.when(in_b, F.col("_n").cast("int")).otherwise(F.col("total_violations")).alias("total_violations"),
        default("violations_last_30_days", F.lit(0)).alias("violations_last_30_days"),
        "last_violation",
        F.when(in_b, F.col("_last")).otherwise(F.col("last_updated")).alias("last_updated"))


def chat_storage_rows(messages: DataFrame, decisions: DataFrame) -> DataFrame:
    """Stored chat rows: event time in ms, month partition, first stored decision."""
    first = (decisions.groupBy("message_id")
                      .agg(F.min_by(F.struct("decision", "severity"), F.struct("created_at", "id")).alias("d")))
    t = F.timestamp_micros(F.round(F.col("sent_at") * F.lit(1e6)).cast("long"))
    return (messages.join(first, "message_id", "left")
                    .select("message_id", "user_id", "channel_id", "text",
                            F.round(F.col("sent_at") * F.lit(1000.0)).cast("long").alias("event_time_ms"),
                            t.alias("created_at"), F.trunc(t, "month").alias("month"),
                            F.col("d.decision").alias("decision"), F.col("d.severity").alias("severity")))


def refresh_from(existing: DataFrame, hour: str = "metric_hour", lookback_hours: int = 1) -> Column:
    """The first hour to compute anew: the newest stored one less ``lookback_hours``.

    With nothing stored it lies before all data."""
    newest = existing.agg(F.date_format(F.max(hour) - F.expr(f"INTERVAL {lookback_hours} HOURS"), "yyyy-MM-dd HH:mm:ss")).first()[0]
    return F.lit(newest or "0001-01-01 00:00:00").cast("timestamp")


def read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
