"""User reputation: decayed violation impact, activity counters, scores,
risk levels, automatic sanctions and routing profiles.

All per-user figures are aggregates (``groupBy`` with map-side combine) over
event-time windows ending at ``as_of``; no wall clock is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modspark import policy
from modspark.operators import sequence as S

DAY_US = 86_400 * S.US


def ts_lit(as_of: dt.datetime | str) -> Column:
    """A UTC timestamp literal."""
    if isinstance(as_of, str):
        return F.to_timestamp(F.lit(as_of))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(as_of.timestamp() * 1_000_000)))


def whole_days(start: Column, end: Column) -> Column:
    """Whole elapsed days from ``start`` to ``end`` (floor of the exact gap)."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(DAY_US)).cast("long")


def violation_impact(violations: DataFrame, as_of) -> DataFrame:
    """Per user: min(100, sum of 10 x severity x exp(-days / 90))."""
    t = ts_lit(as_of)
    v = violations.where(F.col("created_at") <= t)
    term = (F.lit(10.0) * F.col("severity").cast("double")
            * F.exp(-whole_days(F.col("created_at"), t).cast("double") / F.lit(policy.DECAY_DAYS)))
    return (v.groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("violation_count"),
                  F.least(F.lit(100.0), F.sum(term)).alias("impact")))


def activity_counters(content: DataFrame, results: DataFrame, violations: DataFrame,
                      as_of) -> DataFrame:
    """Per user: outcome counts, recent moderated posts and violations.

    Results reach users through their content; results and violations after
    ``as_of`` are ignored.
    """
    t = ts_lit(as_of)
    r = (results.where(F.col("created_at") <= t).select("content_id", "decision")
                .join(content.select("content_id", "user_id", F.col("created_at").alias("c_at")),
                      "content_id")
                .where(F.col("user_id").isNotNull()))

    # One row per (user, post) first: a post's creation time is fixed, so the
    # recent-post counts become plain conditional counts (no distinct
    # aggregate, which would expand every row once per distinct column).
    per_post = r.groupBy("user_id", "content_id").agg(
        F.first("c_at").alias("c_at"),
        F.count_if(F.col("decision") == "approved").alias("_a"),
        F.count_if(F.col("decision") == "rejected").alias("_r"))

    def recent(seconds: int) -> Column:
        return F.count_if((F.col("c_at") > t - F.expr(f"INTERVAL {seconds} SECONDS")) & (F.col("c_at") <= t))

    posts = per_post.groupBy("user_id").agg(
        F.sum("_a").alias("approved_posts"),
        F.sum("_r").alias("rejected_posts"),
        recent(3600).alias("posts_last_hour"),
        recent(86400).alias("posts_last_day"),
        recent(7 * 86400).alias("posts_last_week"))
    v = (violations.where(F.col("created_at") <= t)
                   .groupBy("user_id")
                   .agg(F.count(F.lit(1)).alias("total_violations"),
                        F.count_if(F.col("created_at") > t - F.expr("INTERVAL 30 DAYS"))
                         .alias("violations_last_30_days"),
                        F.max("created_at").alias("last_violation")))
    out = posts.join(v, "user_id", "full")
    zero = ["approved_posts", "rejected_posts", "posts_last_hour", "posts_last_day",
            "posts_last_week", "total_violations", "violations_last_30_days"]
    out = out.fillna(0, subset=zero)
    return out.select(
        "user_id",
        (F.col("approved_posts") + F.col("rejected_posts")).cast("long").alias("total_posts"),
        *[F.col(c).cast("long").alias(c) for c in ["approved_posts", "rejected_posts",
                                                    "posts_last_hour", "posts_last_day",
                                                    "posts_last_week", "total_violations",
                                                    "violations_last_30_days"]],
        "last_violation")


def classify_risk(score: Column, recent_violations: Column) -> Column:
    """Risk level from a 0-100 score and the 30-day violation count."""
    v = recent_violations
    return (F.when((score >= 80) & (v == 0), "trusted")
             .when((score >= 50) & (v <= 1), "normal")
             .when((score >= 30) | (v <= 3), "watch")
             .when(score >= 10, "restricted")
             .otherwise("banned"))


def score_of(approval_rate: Column, age_days: Column, impact: Column, standing: Column) -> Column:
    """The reputation score, 0 to 100, from its four parts."""
    return (F.lit(0.3) * F.lit(100.0) * approval_rate
            + F.lit(0.2) * F.least(F.lit(100.0), age_days.cast("double") / F.lit(3.65))
            + F.lit(0.3) * (F.lit(100.0) - impact)
            + F.lit(0.2) * standing)


def reputation_scores(accounts: DataFrame, reputations: DataFrame, counters: DataFrame,
                      impact: DataFrame, as_of) -> DataFrame:
    """Score every account and classify its risk level."""
    t = ts_lit(as_of)
    standing = (reputations.groupBy("user_id")
                           .agg(F.max_by("community_standing", "last_updated").alias("standing")))
    a = (accounts.select(F.col("id").alias("user_id"), "created_at")
                 .join(counters.select("user_id", "approved_posts", "rejected_posts",
                                       "violations_last_30_days"), "user_id", "left")
                 .join(impact.select("user_id", "impact"), "user_id", "left")
                 .join(standing, "user_id", "left"))
    appr = F.coalesce(F.col("approved_posts"), F.lit(0)).cast("double")
    rej = F.coalesce(F.col("rejected_posts"), F.lit(0)).cast("double")
    rate = F.when(appr + rej == 0, F.lit(1.0)).otherwise(appr / (appr + rej))
    age = F.greatest(F.lit(0), whole_days(F.col("created_at"), t))
    imp = F.coalesce(F.col("impact"), F.lit(0.0))
    stand = F.coalesce(F.col("standing").cast("double"), F.lit(policy.DEFAULT_STANDING))
    score = score_of(F.col("approval_rate"), F.col("age_days"), F.col("impact"), stand)
    out = (a.withColumn("approval_rate", rate)
            .withColumn("age_days", age.cast("long"))
            .withColumn("impact", imp)
            .withColumn("score", score)
            .withColumn("violations_last_30_days",
                        F.coalesce(F.col("violations_last_30_days"), F.lit(0)).cast("long")))
    return out.select("user_id", "approval_rate", "age_days", "impact", "score",
                      "violations_last_30_days",
                      classify_risk(F.col("score"), F.col("violations_last_30_days")).alias("risk_level"))


def _limits(level: Column, which: int) -> Column:
    expr = None
    for name, lim in policy.RATE_LIMITS.items():
        expr = (F.when(level == name, F.lit(lim[which])) if expr is None
                else expr.when(level == name, F.lit(lim[which])))
    return expr


def risk_profiles(scores: DataFrame, counters: DataFrame, accounts: DataFrame) -> DataFrame:
    """Routing profile per account: risk, review and fast-track flags, limits."""
    acc = accounts.select(F.col("id").alias("user_id"), "is_banned", "banned_until")
    p = (scores.select("user_id", "score", "risk_level")
               .join(counters.select("user_id", "posts_last_hour"), "user_id", "left")
               .join(acc, "user_id", "left"))
    level = F.col("risk_level")
    hourly = F.coalesce(F.col("posts_last_hour"), F.lit(0))
    return p.select(
        "user_id", "risk_level",
        (F.lit(1.0) - F.col("score") / F.lit(100.0)).alias("user_risk"),
        level.isin("watch", "restricted").alias("requires_review"),
        (level == "trusted").alias("fast_track"),
        ((level == "banned") & F.coalesce(F.col("is_banned"), F.lit(False))
         & F.col("banned_until").isNull()).alias("shadow_banned"),
        _limits(level, 0).cast("int").alias("minute_limit"),
        _limits(level, 1).cast("int").alias("hour_limit"),
        (hourly.cast("double") / F.lit(60.0)).alias("velocity"),
        (hourly.cast("double") > _limits(level, 1).cast("double") / F.lit(2.0)).alias("is_bursting"))


def apply_sanctions(violations: DataFrame) -> DataFrame:
    """Replay violations per user and derive bans, mutes, level and multiplier.

    The 30-day count at each violation is a trailing event-time count split by
    time bucket (see :mod:`modspark.operators.sequence`), then the per-user
    outcome is a set of order-aware aggregates (``max_by`` on (time, id)).
    """
    v = violations.withColumn("_t", F.unix_micros("created_at"))
    counts = S.trailing_counts(v, "user_id", "_t", "id", {"_n": 30 * 86400}, cell_us=3600 * S.US, group_us=30 * 86400 * S.US)
    # Every violation in (t - 30 days, t] counts, including ones at the same instant.
    same_instant = (v.groupBy("user_id", "_t").agg(F.count(F.lit(1)).alias("_same")))
    ranked = (counts
               .withColumn("_rk", F.row_number().over(
                   Window.partitionBy("user_id", "_t").orderBy("id"))))
    ranked = ranked.join(same_instant, ["user_id", "_t"])
    n = F.col("_n") + F.col("_same") - F.col("_rk")
    typ = F.col("violation_type")
    rule = (F.when(typ.isin("csam", "threat"), "permanent_ban")
             .when(n >= 5, "ban")
             .when(n >= 3, "mute")
             .when(n >= 2, "watch"))
    r = ranked.withColumn("rule", rule)
    order = F.struct("created_at", "id")
    is_ban = F.col("rule").isin("permanent_ban", "ban")
    ban_until = F.when(F.col("rule") == "ban", F.col("created_at") + F.expr("INTERVAL 30 DAYS"))
    mute_until = F.col("created_at") + F.expr("INTERVAL 24 HOURS")
    level = F.when(F.col("rule") == "mute", "restricted").when(F.col("rule") == "watch", "watch")
    g = r.groupBy("user_id").agg(
        F.coalesce(F.bool_or(is_ban), F.lit(False)).alias("is_banned"),
        F.max_by(F.struct(ban_until.alias("u")), F.when(is_ban, order)).alias("_ban"),
        F.coalesce(F.bool_or(F.col("rule") == "mute"), F.lit(False)).alias("is_muted"),
        F.max_by(F.struct(mute_until.alias("u")), F.when(F.col("rule") == "mute", order)).alias("_mute"),
        F.max_by(F.struct(level.alias("l")), F.when(level.isNotNull(), order)).alias("_lvl"),
        F.bool_or(F.col("rule") == "watch").alias("_watch"))
    return g.select(
        "user_id", "is_banned",
        F.when(F.col("is_banned"), F.col("_ban.u")).alias("banned_until"),
        "is_muted",
        F.when(F.col("is_muted"), F.col("_mute.u")).alias("muted_until"),
        F.when(F.col("is_banned"), F.lit("banned")).otherwise(F.col("_lvl.l")).alias("risk_level"),
        F.when(F.col("_watch"), F.lit(2.0)).otherwise(F.lit(1.0)).alias("rate_limit_multiplier"))
