"""Staging models and marts: cleaned content, staged results and review tasks,
the wide content fact, and the hourly, SLA and user-risk marts.

Marts aggregate before they join (the user-risk mart builds its violation and
content aggregates separately, then joins them to accounts), which keeps the
joins at one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modspark import policy
from modspark.operators.reputation import whole_days



def stage_content(content: DataFrame) -> DataFrame:
    """Dated content with filled text and length, media and time-bucket columns.

    Content that comes without ``text_content`` has no text columns in the result."""
    text = F.coalesce(F.col("text_content"), F.lit(""))
    texts = [text.alias("text_content"), F.length(text).cast("int").alias("text_length")] if "text_content" in content.columns else []
    media = F.coalesce(F.size("media_urls"), F.lit(0))
    return (content.where(F.col("created_at").isNotNull())
                   .select("content_id", "user_id", "content_type", *texts,
                           (F.col("image_url").isNotNull() | (media > 0)).alias("has_media"),
                           media.cast("int").alias("media_count"),
                           "created_at",
                           F.date_trunc("hour", "created_at").alias("created_hour"),
                           F.to_date("created_at").alias("created_date")))


def stage_results(results: DataFrame, scores: DataFrame, images: DataFrame) -> DataFrame:
    """Results left-joined to their model scores and image analysis."""
    s = scores.select(F.col("moderation_result_id").alias("result_id"),
                      F.col("toxicity").cast("double").alias("toxicity"),
                      F.col("spam_probability").cast("double").alias("spam_probability"),
                      F.col("confidence").cast("double").alias("ml_confidence"))
    i = images.select(F.col("moderation_result_id").alias("result_id"),
                      F.col("explicit_nudity").cast("double").alias("explicit_nudity"))
    r = results.select(F.col("id").alias("result_id"), "content_id", "decision", "decision_source",
                       "tier_processed", "severity", "violations",
                       F.col("combined_risk_score").cast("double").alias("combined_risk_score"),
                       "processing_time_ms", "is_appealed", "appeal_result", "moderator_id",
                       F.col("created_at").alias("result_created_at"))
    out = r.join(s, "result_id", "left").join(i, "result_id", "left")
    d = F.col("decision")
    return out.select(
        "*",
        F.size("violations").cast("int").alias("violation_count"),
        (d == "approved").alias("is_approved"), (d == "rejected").alias("is_rejected"),
        (d == "escalated").alias("is_escalated"),
        F.date_trunc("hour", "result_created_at").alias("decision_hour"),
        F.to_date("result_created_at").alias("decision_date"))


def priority_label(priority: Column) -> Column:
    out = None
    for k, name in policy.PRIORITY_NAMES.items():
        out = F.when(priority == k, name) if out is None else out.when(priority == k, name)
    return out.otherwise("unknown")


def _minutes(a: Column, b: Column) -> Column:
    return (F.unix_micros(b) - F.unix_micros(a)).cast("double") / F.lit(60e6)


def task_sla(tasks: DataFrame, as_of: Column) -> DataFrame:
    """Per task: SLA window, wait (to completion, else ``as_of``) and outcome.

    ``met_sla`` is true when completed by the deadline, false when completed
    late or still open past it, and null while open within it.
    """
    met = (F.when(F.col("completed_at").isNotNull(), F.col("completed_at") <= F.col("sla_deadline"))
            .when(as_of > F.col("sla_deadline"), F.lit(False)))
    return tasks.select(
        "*", priority_label(F.col("priority")).alias("priority_label"),
        _minutes(F.col("created_at"), F.col("sla_deadline")).alias("sla_minutes"),
        _minutes(F.col("created_at"), F.coalesce(F.col("completed_at"), as_of)).alias("wait_minutes"),
        met.alias("met_sla"),
        F.date_trunc("hour", "created_at").alias("created_hour"),
        F.to_date("created_at").alias("created_date"))


def stage_review_tasks(tasks: DataFrame, verdicts: DataFrame, as_of: Column) -> DataFrame:
    """Tasks left-joined to verdicts, with SLA window, wait and outcome."""
    v = verdicts.select(F.col("id").alias("verdict_id"), "task_id", "action_taken",
                        "decision_time_seconds", "user_warning_issued", "user_muted", "user_banned",
                        F.col("moderator_id"), F.col("created_at").alias("verdict_created_at"))
    t = tasks.select(F.col("id").alias("task_id"), "content_id", "priority", "sla_deadline",
                     "is_completed", "is_escalated", "created_at", "completed_at")
    return task_sla(t, as_of).join(v, "task_id", "left")


def content_with_results(staged_content: DataFrame, staged_results: DataFrame,
                         accounts: DataFrame) -> DataFrame:
    """Wide fact: one row per content and result (content without one: one row)."""
    acc = accounts.select(F.col("id").alias("user_id"), F.col("risk_level").alias("user_risk_level"))
    f = (staged_content.join(staged_results, "content_id", "left")
                       .join(acc, "user_id", "left"))
    secs = (F.unix_micros("result_created_at") - F.unix_micros("created_at")).cast("double") / F.lit(1e6)
    return f.withColumn("total_processing_seconds", secs)


def round_half_up_ratio(num: Column, den: Column, digits: int) -> Column:
    """num / den rounded half up to ``digits`` decimals, exactly.

    Both inputs are non-negative integers; the rounding is done in integer
    arithmetic, as an exact decimal mean would be, so values such as 0.145
    round to 0.15 rather than following their binary approximation.
    """
    scale = 10 ** digits
    top = num.cast("long") * F.lit(2 * scale) + den.cast("long")
    bottom = den.cast("long") * F.lit(2)
    q = (top - F.pmod(top, bottom)) / bottom
    return F.when(den > 0, q / F.lit(float(scale)))


def exact_mean(col: str, scale_in: int, digits: int) -> Column:
    """Mean of a column holding decimals with ``scale_in`` places, rounded half
    up to ``digits`` places (nulls ignored)."""
    k = F.round(F.col(col).cast("double") * F.lit(float(10 ** scale_in))).cast("long")
    return _mean_of_ints(k, scale_in, digits)


def _mean_of_ints(k: Column, scale_in: int, digits: int) -> Column:
    total = F.sum(k) * F.lit(10 ** (digits - scale_in))
    n = F.count(k)
    scale = 10 ** digits
    top = total * F.lit(2) + n
    bottom = n * F.lit(2)
    q = (top - F.pmod(top, bottom)) / bottom
    return F.when(n > 0, q / F.lit(float(scale)))


def _pct(expr: Column, p: float) -> Column:
    return F.bround(F.percentile(expr, F.lit(p)), 0).cast("int")


def hourly_metrics(fact: DataFrame) -> DataFrame:
    """Hourly moderation mart over fact rows that have a result."""
    f = fact.where(F.col("result_id").isNotNull())
    has = lambda v: F.count_if(F.coalesce(F.array_contains("violations", v), F.lit(False)))
    cnt = lambda c, v: F.count_if(F.col(c) == v)
    g = f.groupBy(F.col("created_hour").alias("metric_hour")).agg(
        F.count_distinct("content_id").alias("total_content"),
        F.count_distinct("user_id").alias("unique_users"),
        cnt("decision", "approved").alias("approved_count"),
        cnt("decision", "rejected").alias("rejected_count"),
        cnt("decision", "escalated").alias("escalated_count"),
        cnt("tier_processed", "tier1_fast").alias("tier1_decisions"),
        cnt("tier_processed", "tier2_ml").alias("tier2_decisions"),
        cnt("tier_processed", "tier3_complex").alias("tier3_decisions"),
        exact_mean("processing_time_ms", 0, 2).alias("avg_processing_time_ms"),
        _pct(F.col("processing_time_ms"), 0.5).alias("p50_processing_time_ms"),
        _pct(F.col("processing_time_ms"), 0.95).alias("p95_processing_time_ms"),
        _pct(F.col("processing_time_ms"), 0.99).alias("p99_processing_time_ms"),
        has("spam").alias("violation_spam"),
        has("hate_speech").alias("violation_hate_speech"),
        has("harassment").alias("violation_harassment"),
        has("violence").alias("violation_violence"),
        has("adult_content").alias("violation_adult"),
        exact_mean("toxicity", 4, 4).alias("avg_toxicity"),
        exact_mean("spam_probability", 4, 4).alias("avg_spam_probability"),
        exact_mean("ml_confidence", 4, 4).alias("avg_ml_confidence"),
        cnt("content_type", "forum_post").alias("forum_posts"),
        cnt("content_type", "image").alias("images"),
        cnt("content_type", "live_chat").alias("live_chat"),
        exact_mean("combined_risk_score", 4, 4).alias("avg_risk_score"),
        F.count_if(F.col("user_risk_level").isin("watch", "restricted")).alias("high_risk_users"))
    rate = lambda c: round_half_up_ratio(F.col(c) * F.lit(100), F.col("total_content"), 2)
    return (g.withColumn("approval_rate_pct", rate("approved_count"))
             .withColumn("rejection_rate_pct", rate("rejected_count")))


def sla_performance(staged: DataFrame) -> DataFrame:
    """Hourly SLA mart per priority over staged task x verdict rows."""
    g = staged.groupBy(F.col("created_hour").alias("metric_hour"), "priority").agg(
        F.count(F.lit(1)).alias("total_tasks"),
        F.count_if(F.col("is_completed")).alias("completed_tasks"),
        F.count_if(~F.col("is_completed")).alias("pending_tasks"),
        F.count_if(F.col("met_sla") == F.lit(True)).alias("met_sla_count"),
        F.count_if(F.col("met_sla") == F.lit(False)).alias("breached_sla_count"),
        F.round(F.avg("wait_minutes"), 2).alias("avg_wait_minutes"),
        F.round(F.max("wait_minutes"), 2).alias("max_wait_minutes"),
        F.min(F.when(F.col("is_completed"), F.col("wait_minutes"))).alias("min_completion_minutes"),
        F.avg(F.when(F.col("decision_time_seconds") > 0, F.col("decision_time_seconds")))
         .alias("avg_decision_seconds"),
        F.count_if(F.col("is_escalated")).alias("escalated_count"),
        F.count_if(F.col("user_warning_issued")).alias("warnings_issued"),
        F.count_if(F.col("user_muted")).alias("mutes_issued"),
        F.count_if(F.col("user_banned")).alias("bans_issued"))
    judged = F.col("met_sla_count") + F.col("breached_sla_count")
    comp = F.when(judged == 0, F.lit(100.0)).otherwise(
        F.round(F.lit(100.0) * F.col("met_sla_count") / judged, 2))
    return g.withColumn("compliance_pct", comp).select(
        "metric_hour", "priority", "total_tasks", "completed_tasks", "pending_tasks", "met_sla_count",
        "breached_sla_count", "compliance_pct", "avg_wait_minutes", "max_wait_minutes",
        "min_completion_minutes", "avg_decision_seconds", "escalated_count", "warnings_issued",
        "mutes_issued", "bans_issued")


def user_risk_analysis(accounts: DataFrame, violations: DataFrame, results: DataFrame,
                       content: DataFrame, as_of: Column) -> DataFrame:
    """Per-account risk mart: violation windows and types, outcomes, tier, age."""
    d0 = F.date_trunc("day", as_of)
    v = violations.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_violations"),
        F.count_if(F.col("created_at") >= d0 - F.expr("INTERVAL 30 DAYS")).alias("violations_30d"),
        F.count_if(F.col("created_at") >= d0 - F.expr("INTERVAL 7 DAYS")).alias("violations_7d"),
        F.count_if(F.col("violation_type") == "spam").alias("spam_violations"),
        F.count_if(F.col("violation_type") == "harassment").alias("harassment_violations"),
        F.count_if(F.col("violation_type") == "hate_speech").alias("hate_speech_violations"),
        F.max("severity").alias("max_severity"),
        F.max("created_at").alias("last_violation"))
    c = (results.select("content_id", "decision")
                .join(content.select("content_id", "user_id"), "content_id")
                .groupBy("user_id").agg(
                    F.count_distinct("content_id").alias("content_count"),
                    F.count_distinct(F.when(F.col("decision") == "approved", F.col("content_id")))
                     .alias("approved_count"),
                    F.count_distinct(F.when(F.col("decision") == "rejected", F.col("content_id")))
                     .alias("rejected_count")))
    a = (accounts.select(F.col("id").alias("user_id"), "created_at", "last_active")
                 .join(v, "user_id", "left").join(c, "user_id", "left"))
    zero = ["total_violations", "violations_30d", "violations_7d", "spam_violations",
            "harassment_violations", "hate_speech_violations", "content_count", "approved_count",
            "rejected_count"]
    a = a.fillna(0, subset=zero)
    tier = (F.when(F.col("violations_7d") >= 3, "critical")
             .when(F.col("violations_30d") >= 5, "high")
             .when(F.col("total_violations") >= 3, "medium")
             .otherwise("low"))
    low = F.when(F.col("content_count") > 0,
                 F.col("approved_count").cast("double") / F.col("content_count") < 0.5).otherwise(False)
    return a.select(
        "user_id", *[F.col(z).cast("long").alias(z) for z in zero[:6]],
        "max_severity", "last_violation", F.col("content_count").cast("long").alias("content_count"),
        F.col("rejected_count").cast("long").alias("rejected_count"),
        tier.alias("risk_tier"), low.alias("low_approval"),
        whole_days(F.col("created_at"), as_of).alias("account_age_days"),
        whole_days(F.col("last_active"), as_of).alias("idle_days"))
