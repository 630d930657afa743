"""Staging, fact and mart jobs, and the dashboard queries built on the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modspark.operators import marts as M
from modspark.operators.reputation import ts_lit
from modspark.plans.common import AS_OF, side_by_side
from modspark.session import fresh_dir
from modspark.sources.sinks import write_mart
from modspark.sources.tables import content_events, read_table


STAGED_COLUMNS = ("user_id", "content_type", "image_url", "media_urls", "created_at")


def _staged_content(spark, base):
    """Staged content without its texts, which the marts don't use."""
    return M.stage_content(content_events(spark, base, STAGED_COLUMNS))


def _staged_results(spark, base):
    return M.stage_results(read_table(spark, base, "mod_results"),
                           read_table(spark, base, "model_scores"),
                           read_table(spark, base, "image_scans"))


def _staged_tasks(spark, base, as_of=AS_OF):
    return M.stage_review_tasks(read_table(spark, base, "review_tasks"),
                                read_table(spark, base, "review_verdicts"), ts_lit(as_of))


def _fact(spark, base):
    return M.content_with_results(_staged_content(spark, base), _staged_results(spark, base),
                                  read_table(spark, base, "accounts"))


def hourly(spark, base):
    return M.hourly_metrics(_fact(spark, base))


def sla_mart(spark, base, as_of=AS_OF):
    return M.sla_performance(_staged_tasks(spark, base, as_of))


def risk_mart(spark, base, as_of=AS_OF):
    return M.user_risk_analysis(read_table(spark, base, "accounts"),
                                read_table(spark, base, "violations_log"),
                                read_table(spark, base, "mod_results"),
                                content_events(spark, base, ["user_id"]), ts_lit(as_of))


def stage_content(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned content: dated rows, filled text, length, media and time buckets."""
    return M.stage_content(content_events(spark, base, (*STAGED_COLUMNS, "text_content"))).select(
        "content_id", "user_id", "content_type", "text_content", "text_length", "has_media",
        "media_count", "created_at", "created_hour", "created_date")


def stage_results(spark: SparkSession, base: str) -> DataFrame:
    """Results with scores, image analysis, decision flags and time buckets."""
    return _staged_results(spark, base).select(
        "result_id", "content_id", "decision", "tier_processed", "severity", "violation_count",
        "is_approved", "is_rejected", "is_escalated", "toxicity", "spam_probability",
        "ml_confidence", "explicit_nudity", "processing_time_ms", "decision_hour", "decision_date")


def stage_review_tasks(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Tasks with verdicts, SLA window, wait, priority label and SLA outcome."""
    return _staged_tasks(spark, base, as_of).select(
        "task_id", "verdict_id", "priority", "priority_label", "sla_minutes", "wait_minutes",
        "met_sla", "is_completed", "action_taken", "created_hour")


def content_with_results(spark: SparkSession, base: str) -> DataFrame:
    """The wide content fact."""
    return _fact(spark, base).select(
        "content_id", "result_id", "user_id", "content_type", "created_hour", "decision",
        "user_risk_level", "total_processing_seconds")


def hourly_moderation_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Hourly moderation mart per content-creation hour, written partitioned by hour."""
    mart, path = hourly(spark, base), fresh_dir(spark, "hourly_moderation_metrics")
    write_mart(mart, path)
    return spark.read.schema(mart.schema).parquet(path).select(mart.columns)


def sla_performance(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Hourly review SLA mart per priority."""
    return sla_mart(spark, base, as_of)


def user_risk_analysis(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Per-user risk mart."""
    return risk_mart(spark, base, as_of).select(
        "user_id", "total_violations", "violations_30d", "violations_7d", "spam_violations",
        "max_severity", "last_violation", "content_count", "risk_tier", "low_approval",
        "account_age_days", "idle_days")


def users_by_risk_level(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Users per risk tier of the user risk mart."""
    return risk_mart(spark, base, as_of).groupBy("risk_tier").agg(F.count(F.lit(1)).alias("users"))


def _last_day(df: DataFrame, as_of, col: str = "metric_hour") -> DataFrame:
    t = ts_lit(as_of)
    return df.where((F.col(col) >= t - F.expr("INTERVAL 24 HOURS")) & (F.col(col) <= t))


def overview_series(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Last 24 hours of the hourly mart: throughput, percentiles, violations."""
    return _last_day(hourly(spark, base), as_of).select(
        "metric_hour", "total_content", "p50_processing_time_ms", "p95_processing_time_ms",
        "p99_processing_time_ms", "violation_spam", "violation_hate_speech", "violation_harassment",
        "violation_violence", "violation_adult")


def decisions_by_tier(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Decisions per tier over the last day, as three labelled rows."""
    g = _last_day(hourly(spark, base), as_of).agg(
        *[F.coalesce(F.sum(f"tier{i}_decisions"), F.lit(0)).cast("long").alias(f"Tier {i}")
          for i in (1, 2, 3)])
    return g.unpivot([], ["Tier 1", "Tier 2", "Tier 3"], "tier", "decisions")


def latency_moving_average(spark: SparkSession, base: str) -> DataFrame:
    """Mean latency over each hourly row and up to five rows before it.

    The mart has one row per hour, so this window over the whole mart is
    small regardless of the fact table's size.
    """
    w = Window.orderBy("metric_hour").rowsBetween(-5, 0)
    return hourly(spark, base).select("metric_hour", "avg_processing_time_ms",
                                      F.avg("avg_processing_time_ms").over(w).alias("moving_avg_ms"))


def sla_compliance_summary(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Unweighted 24-hour mean compliance, overall and for priorities 5, 4, 3."""
    s = _last_day(sla_mart(spark, base, as_of), as_of)
    by = lambda p: F.avg(F.when(F.col("priority") == p, F.col("compliance_pct")))
    return s.agg(F.avg("compliance_pct").alias("overall"), by(5).alias("critical"),
                 by(4).alias("urgent"), by(3).alias("high"))


def queue_by_priority(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Hourly backlog per priority and mean wait of the top three priorities."""
    s = _last_day(sla_mart(spark, base, as_of), as_of)
    pend = lambda p: F.coalesce(F.sum(F.when(F.col("priority") == p, F.col("pending_tasks"))), F.lit(0))
    wait = lambda p: F.max(F.when(F.col("priority") == p, F.col("avg_wait_minutes")))
    return s.groupBy("metric_hour").agg(
        *[pend(p).cast("long").alias(f"pending_p{p}") for p in (1, 2, 3, 4, 5)],
        *[wait(p).alias(f"wait_p{p}") for p in (5, 4, 3)])


def review_outcomes_hourly(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Hourly warnings, mutes, bans, completions, escalations and breaches."""
    s = _last_day(sla_mart(spark, base, as_of), as_of)
    return s.groupBy("metric_hour").agg(
        F.sum("warnings_issued").alias("warnings"), F.sum("mutes_issued").alias("mutes"),
        F.sum("bans_issued").alias("bans"), F.sum("completed_tasks").alias("completed"),
        F.sum("escalated_count").alias("escalated"), F.sum("breached_sla_count").alias("breached"))


def overview_kpis(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Headline dashboard figures at ``as_of``."""
    t = ts_lit(as_of)
    h = hourly(spark, base)
    s = sla_mart(spark, base, as_of)
    hour_ago = t - F.expr("INTERVAL 1 HOUR")
    a = h.where(F.col("metric_hour") >= hour_ago).agg(
        F.sum("total_content").cast("long").alias("content_last_hour"))
    b = s.where(F.col("metric_hour") >= hour_ago).agg(
        F.avg("compliance_pct").alias("compliance_last_hour"),
        F.sum("pending_tasks").cast("long").alias("pending_last_hour"))
    newest = h.where(F.col("metric_hour") <= t).agg(
        F.max_by(F.struct("approval_rate_pct", "avg_processing_time_ms"), "metric_hour").alias("n"))
    c = newest.select(F.col("n.approval_rate_pct").alias("newest_approval_pct"),
                      F.col("n.avg_processing_time_ms").alias("newest_latency_ms"))
    d = risk_mart(spark, base, as_of).agg(F.count_if(F.col("risk_tier") == "critical").alias("critical_users"))
    return side_by_side(a, b, c, d)
