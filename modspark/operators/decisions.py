"""Routing, combination, final decisions and review tasks for content.

The whole content flow is one chain of projections: a left join attaches
the author's risk profile, fast approval and tier-1 exits are ``when``
branches, and tier-2 scores are only materialised for rows that reach tier 2.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modspark import policy
from modspark.session import materialize


def attach_risk_profile(content: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left-join routing profiles by user; unknown users are normal, risk 0.5."""
    p = profiles.select("user_id", "risk_level", "user_risk", "requires_review",
                        "fast_track", "is_bursting")
    known = content.join(p, "user_id", "left")
    missing = F.col("user_risk").isNull() & F.col("risk_level").isNull()
    return (known.withColumn("_unknown", missing)
                 .withColumn("risk_level", F.when(F.col("_unknown"), F.lit(policy.UNKNOWN_USER_LEVEL))
                             .otherwise(F.col("risk_level")))
                 .withColumn("user_risk", F.when(F.col("_unknown"), F.lit(policy.UNKNOWN_USER_RISK))
                             .otherwise(F.col("user_risk")))
                 .withColumn("requires_review", F.coalesce("requires_review", F.lit(False)))
                 .withColumn("fast_track", F.coalesce("fast_track", F.lit(False)))
                 .withColumn("is_bursting", F.coalesce("is_bursting", F.lit(False)))
                 .drop("_unknown"))


def can_fast_approve(df: DataFrame) -> Column:
    """Trusted author, no image or media, not bursting."""
    no_media = F.col("image_url").isNull() & F.coalesce(F.size("media_urls") == 0, F.lit(True))
    return (F.col("risk_level") == "trusted") & no_media & ~F.col("is_bursting")


def combine_scores(df: DataFrame) -> DataFrame:
    """Combined risk, union of tier-1 and model violations, maximum severity."""
    risk = (F.lit(policy.TRIAGE_WEIGHT) * F.col("triage_confidence")
            + F.lit(policy.MODEL_WEIGHT) * (F.lit(1.0) - F.col("confidence"))
            + F.lit(policy.REPUTATION_WEIGHT) * F.col("user_risk"))
    return (df.withColumn("combined_risk_score", risk)
              .withColumn("combined_violations",
                          F.array_sort(F.array_union(F.col("triage_violations"), F.col("model_violations"))))
              .withColumn("combined_severity", F.greatest("triage_severity", "model_severity")))


def decide(risk: Column, severity: Column, needs_review: Column,
           reject_high_severity: bool = False) -> Column:
    """Decision chain after tier 2: escalate, reject, quarantine or approve."""
    chain = (F.when(needs_review | (risk > F.lit(policy.HUMAN_REVIEW_RISK)), "escalated")
              .when(severity == 4, "rejected")
              .when((severity == 3) & (risk > F.lit(policy.HIGH_SEVERITY_REJECT_RISK)), "rejected"))
    if reject_high_severity:
        chain = chain.when(severity == 3, "rejected")
    return chain.when(severity == 2, "quarantined").otherwise("approved")


def sla_deadline(created: Column, priority: Column) -> Column:
    minutes = F.element_at(F.create_map(*[x for k, m in policy.SLA_MINUTES.items()
                                          for x in (F.lit(k), F.lit(m))]), priority)
    return F.timestamp_add("MINUTE", minutes, created)


def create_review_tasks(results: DataFrame, content: DataFrame,
                        scores: DataFrame | None = None) -> DataFrame:
    """One review task per escalated result, joined to its content.

    ``results`` carries ``id``, ``content_id``, ``decision``, ``severity``,
    ``violations`` and ``created_at``; ``scores`` (optional) carries
    ``moderation_result_id`` and ``confidence``.
    """
    esc = results.where(F.col("decision") == "escalated").select(
        F.col("id").alias("result_id"), "content_id", "severity", "violations", "created_at")
    c = content.select("content_id", "user_id", "content_type", "text_content", "image_url", "media_urls")
    t = esc.join(c, "content_id")
    if scores is not None:
        t = t.join(scores.select(F.col("moderation_result_id").alias("result_id"),
                                 F.col("confidence").cast("double").alias("_conf")),
                   "result_id", "left")
    else:
        t = t.withColumn("_conf", F.lit(None).cast("double"))
    priority = F.least(F.lit(5), F.col("severity") + 1)
    return t.select(
        "result_id", "content_id", "user_id", "content_type",
        priority.cast("int").alias("priority"),
        sla_deadline(F.col("created_at"), priority).alias("sla_deadline"),
        F.substring("text_content", 1, 500).alias("text_preview"),
        F.when(F.col("image_url").isNotNull(), F.array("image_url"))
         .otherwise(F.coalesce("media_urls", F.array().cast("array<string>"))).alias("image_urls"),
        F.coalesce("violations", F.array().cast("array<string>")).alias("detected_violations"),
        F.coalesce("_conf", F.lit(0.0)).alias("ml_confidence"))


def violation_events(results: DataFrame, content: DataFrame) -> DataFrame:
    """One row per violation entry of each rejected result, repeats kept."""
    rej = results.where(F.col("decision") == "rejected")
    ex = rej.select(F.col("id").alias("result_id"), "content_id", "severity", "created_at",
                    F.posexplode("violations").alias("position", "violation_type"))
    return (ex.join(content.select("content_id", "user_id"), "content_id", "left")
              .select("result_id", F.col("position").cast("int").alias("position"), "user_id",
                      "content_id", "violation_type", "severity",
                      F.lit("content_rejected").alias("action_taken"), "created_at"))


def sla_status(tasks: DataFrame, as_of: Column) -> DataFrame:
    """Time left, breach, percentage left and a display label per task."""
    left = (F.unix_micros("sla_deadline") - F.unix_micros(as_of)).cast("double") / F.lit(1e6)
    window = (F.unix_micros("sla_deadline") - F.unix_micros("created_at")).cast("double") / F.lit(1e6)
    m = F.floor(F.col("seconds_left") / F.lit(60.0)).cast("long")
    label = (F.when(F.col("seconds_left") < 0, F.lit("OVERDUE"))
              .when(m < 60, F.concat(m.cast("string"), F.lit("m")))
              .otherwise(F.concat(F.floor(m / 60).cast("string"), F.lit("h "),
                                  (m % 60).cast("string"), F.lit("m"))))
    return (tasks.withColumn("seconds_left", left)
                 .select(F.col("id").alias("task_id"), "seconds_left",
                         (as_of > F.col("sla_deadline")).alias("is_breached"),
                         F.when(window <= 0, F.lit(0.0))
                          .otherwise(F.greatest(F.lit(0.0), F.col("seconds_left") / window * F.lit(100.0)))
                          .alias("pct_left"),
                         label.alias("label")))


def moderate_content(content: DataFrame, profiles: DataFrame, image_by_url: DataFrame | None = None,
                     reject_high_severity: bool = False, prior_hashes: DataFrame | None = None) -> DataFrame:
    """End-to-end decision of every content row.

    Risk profile, fast approval, tier-1 triage (fast-approved rows do not
    enter the duplicate history), tier-2 text and image scores, combined risk
    and the decision chain. Model scores are null on tier-1 exits.
    """
    from modspark.operators import scoring as S
    from modspark.operators import triage as T

    # The routed rows feed both the duplicate history and the main chain, so
    # they are computed once.
    df = attach_risk_profile(content, profiles)
    df = materialize(df.withColumn("fast_approved", can_fast_approve(df)))
    reviewed = T.flag_duplicates(df.where(~F.col("fast_approved")), prior=prior_hashes)
    firsts = reviewed.select("content_id", "is_duplicate", "text_md5")
    df = (df.join(firsts, "content_id", "left")
            .withColumn("is_duplicate", F.coalesce("is_duplicate", F.lit(False))))
    df = T.triage(df)
    df = S.score_text(df)
    if image_by_url is not None:
        df = S.attach_image_scores(df, image_by_url)
        df = S.detect_violations(df, with_image=True)
    else:
        df = S.detect_violations(df, with_image=False)
    df = combine_scores(df)

    fast = F.col("fast_approved")
    blocked = ~fast & F.col("should_block")
    tier2 = ~fast & ~F.col("should_block")
    decision = (F.when(fast, F.lit("approved"))
                 .when(blocked, F.lit("rejected"))
                 .otherwise(decide(F.col("combined_risk_score"), F.col("combined_severity"),
                                   F.col("needs_review"), reject_high_severity)))
    image_cols = [c for c in ("explicit_nudity", "image_violence", "weapons_detected") if c in df.columns]
    routing = F.concat(
        F.array(F.concat(F.lit("risk_assessment:"), F.col("risk_level"))),
        F.when(fast, F.array(F.lit("fast_approve")))
         .when(blocked, F.array(F.lit("tier1_triage"), F.lit("tier1_block")))
         .otherwise(F.array(F.lit("tier1_triage"), F.lit("tier2_ml"),
                            F.when(F.col("decision") == "escalated", F.lit("human_escalation"))
                             .otherwise(F.concat(F.lit("decision:"), F.col("decision"))))))
    out = (df.withColumn("decision", decision)
             .withColumn("decision_source", F.when(tier2, "tier2_ml").otherwise("tier1_triage"))
             .withColumn("tier_processed", F.when(tier2, "tier2_ml").otherwise("tier1_fast"))
             .withColumn("severity", F.when(fast, F.lit(0)).when(blocked, F.col("triage_severity"))
                         .otherwise(F.col("combined_severity")))
             .withColumn("violations", F.when(fast, F.array().cast("array<string>"))
                         .when(blocked, F.col("triage_violations"))
                         .otherwise(F.col("combined_violations")))
             .withColumn("combined_risk_score", F.when(fast, F.lit(0.0))
                         .when(blocked, F.col("triage_confidence"))
                         .otherwise(F.col("combined_risk_score")))
             .withColumn("ml_scores", F.when(tier2, S.score_struct()))
             .withColumn("image_analysis", F.when(tier2 & F.col("explicit_nudity").isNotNull(),
                                                  F.struct(*image_cols)) if image_cols else F.lit(None))
             .withColumn("needs_review", tier2 & F.col("needs_review"))
             .withColumn("routing_path", routing)
             .withColumn("notes", F.when(fast, F.lit("Fast-tracked: trusted user"))
                         .when(blocked, F.concat(F.lit("Matched patterns: "),
                                                 F.array_join("matched_patterns", ", "))))
             .withColumn("id", F.sha2(F.concat_ws("|", F.col("content_id"), F.lit("moderation")), 256)))
    return out.select(
        "id", "content_id", "user_id", "content_type", "risk_level", "user_risk", "decision",
        "decision_source", "tier_processed", "severity", "violations", "combined_risk_score",
        "triage_confidence", "ml_scores", "image_analysis", "needs_review", "routing_path", "notes",
        "image_url", "media_urls", "text_content", "text_md5", "fast_approved", "created_at", "received_at")


def review_tasks_of(decisions: DataFrame) -> DataFrame:
    """Review tasks of escalated rows of :func:`moderate_content` output."""
    res = decisions.select("id", "content_id", "decision", "severity", "violations",
                           F.col("received_at").alias("created_at"),
                           F.col("ml_scores.confidence").alias("confidence"))
    content = decisions.select("content_id", "user_id", "content_type", "text_content",
                               "image_url", "media_urls")
    scores = res.select(F.col("id").alias("moderation_result_id"), "confidence")
    return create_review_tasks(res, content, scores)
