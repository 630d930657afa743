"""Upsert, append, storage and refresh jobs.

Each job performs its merge, writes the result as a table under the
session's checkpoint folder (a fresh folder per run) and returns that table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modspark.operators import decisions as D
from modspark.operators import marts as M
from modspark.operators.reputation import ts_lit
from modspark.plans.common import AS_OF
from modspark.plans.marts import STAGED_COLUMNS
from modspark.session import fresh_dir
from modspark.sources import sinks as K
from modspark.sources.tables import chat_messages, content_events, read_table

# Default split instants of the incremental jobs (UTC).
SPLIT_AT = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)


def upsert_users(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Account table after merging the authors of all posts; a new snapshot."""
    out = K.upsert_users(read_table(spark, base, "accounts"), read_table(spark, base, "posts"), ts_lit(as_of))
    path = fresh_dir(spark, "accounts")
    K.write_snapshot(out, path)
    return K.read_back(spark, path).select("id", "username", "email", "is_active", "risk_level",
                                           "is_banned", "created_at", "updated_at")


def upsert_content(spark: SparkSession, base: str, split_at=SPLIT_AT) -> DataFrame:
    """Content table built by merging two arrival batches of posts."""
    posts = read_table(spark, base, "posts")
    t = ts_lit(split_at)
    path = fresh_dir(spark, "content")
    K.write_snapshot(K.content_rows(posts.where(F.col("received_at") < t)), path)
    merged = K.merge_content(K.read_back(spark, path), posts.where(F.col("received_at") >= t))
    out_path = fresh_dir(spark, "content")
    K.write_snapshot(merged, out_path)
    return K.read_back(spark, out_path)


def append_review_tasks(spark: SparkSession, base: str, cutoff=SPLIT_AT) -> DataFrame:
    """Task table after appending an overlapping batch; ids never repeat."""
    tasks = read_table(spark, base, "review_tasks")
    c = ts_lit(cutoff)
    path = fresh_dir(spark, "review_tasks")
    K.write_snapshot(tasks.where(F.col("created_at") < c), path)
    K.append_new(tasks.where(F.col("created_at") >= c - F.expr("INTERVAL 1 DAY")), path)
    return spark.read.schema(tasks.schema).parquet(path).select("id", "content_id", "priority", "sla_deadline",
                                                                "is_completed", "created_at")


RESULT_SCORES = ("toxicity", "spam_probability", "hate_speech", "harassment", "violence", "adult_content",
                 "sentiment", "confidence")


def _zero(df: DataFrame, column: str) -> Column:
    """A column with null as 0, in its own type."""
    return F.coalesce(F.col(column), F.lit(0).cast(df.schema[column].dataType)).alias(column)


def store_moderation_results(spark: SparkSession, base: str, cutoff=SPLIT_AT) -> DataFrame:
    """Stored results with their scores after a batch that overlaps them by a day.

    Results that are new are appended, with a review task for each escalated one.
    Scores of the whole batch replace stored ones. The same batch again changes
    nothing."""
    columns = ["id", "content_id", "decision", "severity", "violations", "combined_risk_score", "processing_time_ms", "created_at"]
    results = read_table(spark, base, "mod_results").select(columns)
    scores = (read_table(spark, base, "model_scores").groupBy(F.col("moderation_result_id").alias("id"))
              .agg(F.max_by(F.struct(*RESULT_SCORES), F.struct("created_at", "id")).alias("s")).select("id", "s.*"))
    c, root = ts_lit(cutoff), fresh_dir(spark, "moderation_results")
    before, batch = results.where(F.col("created_at") < c), results.where(F.col("created_at") >= c - F.expr("INTERVAL 1 DAY"))
    K.write_snapshot(before, f"{root}/results")
    K.write_snapshot(scores.join(before, "id", "left_semi"), f"{root}/scores")

    new = batch.join(before.select("id"), "id", "left_anti")
    tasks = D.create_review_tasks(new, content_events(spark, base, ["user_id", "content_type", "text_content", "image_url", "media_urls"]),
                                  scores.withColumnRenamed("id", "moderation_result_id"))
    K.append_new(tasks, f"{root}/tasks", "result_id")
    filled = {"violations": F.coalesce("violations", F.array().cast("array<string>")), "combined_risk_score": _zero(results, "combined_risk_score"),
              "processing_time_ms": _zero(results, "processing_time_ms")}
    K.append_new(batch.withColumns(filled).select(columns), f"{root}/results")
    stored = spark.read.schema(scores.schema).parquet(f"{root}/scores")
    fresh = scores.join(batch, "id", "left_semi").select("id", *[_zero(scores, s) for s in RESULT_SCORES])
    K.write_snapshot(stored.join(fresh, "id", "left_anti").unionByName(fresh), f"{root}/merged_scores")
    merged = spark.read.schema(scores.schema).parquet(f"{root}/merged_scores")
    return (spark.read.schema(results.schema).parquet(f"{root}/results").join(merged, "id", "left")
                 .select(*columns[:-1], *RESULT_SCORES, "created_at"))


def upsert_reputation(spark: SparkSession, base: str) -> DataFrame:
    """Reputation table after applying violation totals; a new snapshot."""
    out = K.upsert_reputation(read_table(spark, base, "reputations"), read_table(spark, base, "violations_log"))
    path = fresh_dir(spark, "reputations")
    K.write_snapshot(out, path)
    return K.read_back(spark, path).select("user_id", "overall_score", "total_violations", "last_updated",
                                           "community_standing")


def store_chat_messages(spark: SparkSession, base: str) -> DataFrame:
    """Chat messages with their first decision, written partitioned by month."""
    rows = K.chat_storage_rows(chat_messages(spark, base), read_table(spark, base, "chat_decisions"))
    path = fresh_dir(spark, "chat_messages")
    K.write_snapshot(rows, path, ["month"])
    dec_path = fresh_dir(spark, "chat_decisions")
    read_table(spark, base, "chat_decisions").write.mode("append").parquet(dec_path)
    return K.read_back(spark, path).select("message_id", "user_id", "channel_id", "text", "event_time_ms",
                                           "created_at", "month", "decision", "severity")


def _hourly_between(spark, base, start, end) -> DataFrame:
    """The hourly mart of the posts created from ``start`` until before ``end``.

    Only those posts are deduplicated and joined: a post is found by any of its copies."""
    wanted = (F.col("created_at") >= start) & (F.col("created_at") < end)
    ids = read_table(spark, base, "posts").where(wanted).select("content_id").distinct()
    posts = content_events(spark, base, STAGED_COLUMNS, among=ids).where(wanted)
    results = read_table(spark, base, "mod_results").join(ids, "content_id", "left_semi")
    staged = M.stage_results(results, read_table(spark, base, "model_scores"), read_table(spark, base, "image_scans"))
    return M.hourly_metrics(M.content_with_results(M.stage_content(posts), staged, read_table(spark, base, "accounts")))


def _refresh(spark: SparkSession, name: str, compute: Callable[[Column, bool], DataFrame]) -> DataFrame:
    """Build a mart by ``compute(first hour, False)`` and refresh it with ``compute(first hour, True)``.

    Only hours from one hour before the newest stored one are computed anew and
    replaced; files of older hours are left alone."""
    path = fresh_dir(spark, name)
    first = compute(F.lit("0001-01-01 00:00:00").cast("timestamp"), False)
    K.write_mart(first, path)
    stored = spark.read.schema(first.schema).parquet(path)
    start = K.refresh_from(stored)
    K.replace_hours(compute(start, True).where(F.col("metric_hour") >= start).select(first.columns), path)
    return spark.read.schema(first.schema).parquet(path).select(first.columns)


def refresh_hourly_mart(spark: SparkSession, base: str, t1=SPLIT_AT, t2=AS_OF) -> DataFrame:
    """Hourly mart built before ``t1`` and refreshed with posts before ``t2``."""
    mart = _refresh(spark, "hourly_mart", lambda start, later: _hourly_between(spark, base, start, ts_lit(t2 if later else t1)))
    return mart.select("metric_hour", "total_content", "approved_count", "rejected_count", "avg_processing_time_ms")


def refresh_sla_mart(spark: SparkSession, base: str, t1=SPLIT_AT, t2=AS_OF) -> DataFrame:
    """SLA mart of the tasks created before ``t1``, as of then, refreshed as of ``t2``."""

    def compute(start: Column, later: bool) -> DataFrame:
        end = ts_lit(t2 if later else t1)
        tasks = read_table(spark, base, "review_tasks").where((F.col("created_at") >= start) & (F.col("created_at") < end))
        return M.sla_performance(M.stage_review_tasks(tasks, read_table(spark, base, "review_verdicts"), end))

    return _refresh(spark, "sla_mart", compute)
