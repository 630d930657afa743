"""Content jobs: triage, scoring, routing and decisions over whole tables."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modspark import policy
from modspark.operators import blocklist, campaigns, rejection
from modspark.operators import decisions as D
from modspark.operators import history as H
from modspark.operators import reputation as U
from modspark.operators import scoring as S
from modspark.operators import sequence as Q
from modspark.operators import triage as T
from modspark.operators.audit import audit_trail
from modspark.plans import common
from modspark.plans.common import AS_OF
from modspark.session import fresh_dir, materialize
from modspark.sources.sinks import append_new, write_snapshot
from modspark.sources.tables import content_events, read_table

# Decisions before this instant (UTC) train the rejection model.
TRAINED_UNTIL = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)


def triage_posts(spark: SparkSession, base: str) -> DataFrame:
    """Tier-1 triage of every post (one row per content id)."""
    content = T.flag_duplicates(content_events(spark, base))
    out = T.triage_results(T.triage(content))
    return out.select(
        "content_id", "user_id",
        F.col("triage_violations").alias("violations"),
        F.col("triage_severity").alias("severity"),
        F.col("triage_confidence").alias("confidence"),
        "should_block", "decision", "matched_patterns", "notes")


def critical_and_profanity_flags(spark: SparkSession, base: str) -> DataFrame:
    """Posts matching the critical threat patterns or the profanity words."""
    df = T.flag_critical_and_profanity(content_events(spark, base))
    return df.select("content_id", "critical_count", "is_critical", "has_profanity")


def blocked_domain_hits(spark: SparkSession, base: str) -> DataFrame:
    """Link hosts of each post and whether one is a blocked domain."""
    df = T.flag_blocked_domains(content_events(spark, base))
    return df.select("content_id", "hosts", "is_blocked")


def duplicate_content_flags(spark: SparkSession, base: str) -> DataFrame:
    """Posts whose exact text someone already posted earlier."""
    df = T.flag_duplicates(content_events(spark, base))
    return df.select("content_id", "text_md5", "is_duplicate", "first_content_id")


def score_posts_text(spark: SparkSession, base: str) -> DataFrame:
    """Lexicon text scores and length-based confidence of every post."""
    df = S.score_text(content_events(spark, base))
    return df.select("content_id", *S.SCORE_COLUMNS)


def attach_image_scores(spark: SparkSession, base: str) -> DataFrame:
    """Supplied image scores of each post, by the URL that would be analysed."""
    content = content_events(spark, base, ["image_url", "media_urls"])
    by_url = S.image_scores_by_url(content, read_table(spark, base, "mod_results"),
                                   read_table(spark, base, "image_scans"))
    return S.attach_image_scores(content, by_url).select(
        "content_id", "analysed_url", "explicit_nudity", "image_violence", "weapons_detected")


def detect_score_violations(spark: SparkSession, base: str) -> DataFrame:
    """Violations, severity and review flag of every stored model score row."""
    ms = read_table(spark, base, "model_scores")
    img = read_table(spark, base, "image_scans").select(
        "moderation_result_id", "explicit_nudity",
        F.col("violence").alias("image_violence"), "weapons_detected")
    df = S.detect_violations(ms.join(img, "moderation_result_id", "left"))
    return df.select("moderation_result_id", F.col("model_violations").alias("violations"),
                     F.col("model_severity").alias("severity"), "needs_review")


def create_review_tasks(spark: SparkSession, base: str) -> DataFrame:
    """Review tasks for every stored escalated result."""
    return D.create_review_tasks(read_table(spark, base, "mod_results"), content_events(spark, base),
                                 read_table(spark, base, "model_scores"))


def violation_events(spark: SparkSession, base: str) -> DataFrame:
    """Violation events of every stored rejected result."""
    return D.violation_events(read_table(spark, base, "mod_results"), content_events(spark, base, ["user_id"]))


def sla_status(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """SLA time left and label of every review task at ``as_of``."""
    return D.sla_status(read_table(spark, base, "review_tasks"), U.ts_lit(as_of))


def due_for_escalation(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Open review tasks older than their priority's escalation limit."""
    t = U.ts_lit(as_of)
    limits = F.create_map(*[x for k, m in policy.ESCALATION_MINUTES.items() for x in (F.lit(k), F.lit(m))])
    tasks = read_table(spark, base, "review_tasks").where(
        (F.col("is_completed") == F.lit(False)) & (F.col("created_at") <= t))
    age = (F.unix_micros(t) - F.unix_micros("created_at")).cast("double") / F.lit(60e6)
    return (tasks.withColumn("age_minutes", age)
                 .withColumn("_limit", F.element_at(limits, F.col("priority")))
                 .where(F.col("_limit").isNotNull() & (F.col("age_minutes") > F.col("_limit")))
                 .select(F.col("id").alias("task_id"), "priority", "age_minutes", "assigned_to"))


def violation_impact(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Time-decayed violation impact of every user with a violation."""
    return U.violation_impact(read_table(spark, base, "violations_log"), as_of)


def activity_counters(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Moderated-post outcomes, recent volume and violations per user."""
    return common.counters(spark, base, as_of)


def reputation_scores(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Reputation score and risk level of every account."""
    return common.scores(spark, base, as_of)


def apply_sanctions(spark: SparkSession, base: str) -> DataFrame:
    """Bans, mutes, level and rate multiplier from replaying violations."""
    return U.apply_sanctions(read_table(spark, base, "violations_log"))


def risk_profiles(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Routing profile of every account."""
    return common.profiles(spark, base, as_of)


def attach_risk_profile(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Author risk profile of each post; unknown authors are normal, risk 0.5."""
    df = D.attach_risk_profile(content_events(spark, base, ["user_id"]), common.profiles(spark, base, as_of))
    return df.select("content_id", "user_id", "risk_level", "user_risk", "requires_review",
                     "fast_track", "is_bursting")


def fast_approve_candidates(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Posts approved at once: trusted author, no media, not bursting."""
    posts = content_events(spark, base, ["user_id", "image_url", "media_urls"])
    df = D.attach_risk_profile(posts, common.profiles(spark, base, as_of))
    return df.where(D.can_fast_approve(df)).select(
        "content_id", F.lit("approved").alias("decision"), F.lit("tier1_fast").alias("tier"),
        F.lit(0).alias("severity"), F.lit(0.0).alias("risk"))


def _moderated(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    content = content_events(spark, base)
    by_url = S.image_scores_by_url(content, read_table(spark, base, "mod_results"),
                                   read_table(spark, base, "image_scans"))
    return D.moderate_content(content, common.profiles(spark, base, as_of), by_url)


def moderate_content_batch(spark: SparkSession, base: str, as_of=AS_OF, root: str | None = None) -> DataFrame:
    """Moderate every post end to end; one decision row per content id.

    Results, model scores and review tasks are appended to ``results``,
    ``scores`` and ``tasks`` under ``root`` (a new folder by default). Posts that
    have a result there keep it, so a repeated run adds nothing."""
    root = root or fresh_dir(spark, "moderated")
    decided = _moderated(spark, base, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    results = decided.drop("text_content")
    append_new(results, f"{root}/results", "content_id")
    append_new(decided.where(F.col("ml_scores").isNotNull()).select(F.col("id").alias("moderation_result_id"), "ml_scores.*"),
               f"{root}/scores", "moderation_result_id")
    append_new(D.review_tasks_of(decided), f"{root}/tasks", "result_id")
    decided.unpersist()
    return spark.read.schema(results.schema).parquet(f"{root}/results")


def combine_and_decide(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Combined risk and decision of the posts that reach tier 2."""
    df = _moderated(spark, base, as_of).where(F.col("decision_source") == "tier2_ml")
    return df.select("content_id", "triage_confidence",
                     F.col("ml_scores.confidence").alias("model_confidence"), "user_risk",
                     "combined_risk_score", "severity", "violations", "needs_review", "decision")


def near_duplicate_posts(spark: SparkSession, base: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of posts whose token sets have Jaccard similarity >= ``threshold``."""
    from modspark.operators.similarity import near_duplicate_pairs
    return near_duplicate_pairs(content_events(spark, base), threshold)


def moderate_with_feedback(spark: SparkSession, base: str) -> DataFrame:
    """Moderate each author's posts in order, feeding decisions back into reputation."""
    from modspark.operators.feedback import moderate_with_feedback as fold
    content = T.flag_duplicates(content_events(spark, base))
    df = S.detect_violations(S.score_text(T.triage(content)), with_image=False)
    df = df.withColumn("combined_severity", F.greatest("triage_severity", "model_severity"))
    # Account age, violations and posting rate are those at the moment of the post.
    posts = materialize(content.where("user_id is not null").select("content_id", "user_id", F.coalesce("created_at", "received_at").alias("posted_at")))
    before = H.violations_before(posts, read_table(spark, base, "violations_log"))
    rate = Q.recent_counts(posts.withColumn("_at", F.unix_micros("posted_at")), "user_id", "_at", "content_id", {"posts_last_hour": 3600})
    acc = read_table(spark, base, "accounts").select(F.col("id").alias("user_id"), F.col("created_at").alias("acc_created"))
    standing = read_table(spark, base, "reputations").groupBy("user_id").agg(
        F.max_by("community_standing", "last_updated").alias("standing"))
    feats = (df.where(F.col("user_id").isNotNull())
               .join(acc, "user_id", "left").join(standing, "user_id", "left").join(before, "content_id", "left")
               .join(rate.select("content_id", "posted_at", "posts_last_hour"), "content_id"))
    hour_limit = F.lit(policy.RATE_LIMITS["trusted"][1])
    feats = feats.select(
        "content_id", "user_id",
        F.unix_micros("posted_at").alias("t_order"),
        F.greatest(F.lit(0), F.coalesce(U.whole_days(F.col("acc_created"), F.col("posted_at")), F.lit(0))).cast("double").alias("age_days"),
        F.coalesce("impact", F.lit(0.0)).alias("impact"),
        F.coalesce(F.col("standing").cast("double"), F.lit(policy.DEFAULT_STANDING)).alias("standing"),
        F.coalesce("recent", F.lit(0)).alias("v30"),
        (F.col("image_url").isNull() & F.coalesce(F.size("media_urls") == 0, F.lit(True))).alias("no_media"),
        (F.col("posts_last_hour") > hour_limit / 2).alias("is_bursting"),
        "should_block", "triage_severity", "triage_confidence", "confidence", "combined_severity", "needs_review")
    return fold(feats)


def score_with_model(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Score the posts that reach tier 2 with a caller-supplied batch model.

    The model used here is the lexicon model written as a pandas function; a
    team replaces it with its own (any function from a pandas Series of texts
    to a frame of the eight scores).
    """
    from modspark.operators.model import lexicon_model, score_with
    moderated = _moderated(spark, base, as_of).where(F.col("decision_source") == "tier2_ml")
    return score_with(moderated.select("content_id", "text_content"), lexicon_model).select(
        "content_id", "scores.*")


def content_audit_trail(spark: SparkSession, base: str) -> DataFrame:
    """Everything that happened to each content item, in order of time."""
    return audit_trail(*[read_table(spark, base, t) for t in ("posts", "mod_results", "violations_log", "review_tasks", "review_verdicts")])


def spam_campaigns(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The campaign of each post that has one.

    A summary with one row for each campaign is written to ``<root>/campaigns``."""
    posts = H.first_arrivals(read_table(spark, base, "posts"))
    texts = content_events(spark, base, ["text_content"]).select("content_id", "text_content")
    found = campaigns.spam_campaigns(texts.join(posts.select("content_id", "user_id"), "content_id"))
    summary = found.groupBy("campaign_id").agg(F.first("campaign_posts").alias("campaign_posts"), F.first("campaign_accounts").alias("campaign_accounts"))
    write_snapshot(summary, f"{root or fresh_dir(spark, 'spam')}/campaigns")
    return found


def train_rejection_model(spark: SparkSession, base: str, cutoff=TRAINED_UNTIL, root: str | None = None) -> DataFrame:
    """Learn from decisions before ``cutoff`` which texts get rejected, and score those decided later.

    The model is saved to ``<root>/model`` and can be loaded from there to score posts."""
    rows = materialize(rejection.labelled_content(read_table(spark, base, "posts"), read_table(spark, base, "mod_results")))
    past = F.col("decided_at") < U.ts_lit(cutoff)
    model = rejection.train(rows.where(past), f"{root or fresh_dir(spark, 'rejection')}/model")
    return rejection.score(model, rows.where(~past)).select("content_id", "label", "score")


def blocklist_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Words and phrases typical of rejected posts, from which moderators extend the word lists."""
    rows = materialize(rejection.labelled_content(read_table(spark, base, "posts"), read_table(spark, base, "mod_results")))
    return blocklist.blocklist_candidates(rows)


def settle_content_status(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The status of each content item after human verdicts, automatic results and appeals.

    The newest human decision counts, without one the newest automatic result. The
    table is written to ``<root>/content_status``."""
    overturned = (F.col("decision") == "rejected") & (F.col("appeal_result") == "overturned")
    results = read_table(spark, base, "mod_results").select(
        "content_id", (F.coalesce("decision_source", F.lit("")) == "tier3_human").alias("human"), "created_at", F.lit(False).alias("verdict"), "id",
        F.when(overturned, "approved").otherwise(F.col("decision")).alias("status"))
    verdicts = read_table(spark, base, "review_verdicts").select(
        "content_id", F.lit(True).alias("human"), "created_at", F.lit(True).alias("verdict"), "id", F.col("decision").alias("status"))
    last = results.unionByName(verdicts).groupBy("content_id").agg(F.max(F.struct("human", "created_at", "verdict", "id", "status")).alias("d"))
    settled = read_table(spark, base, "posts").select("content_id").distinct().join(last, "content_id", "left").select(
        "content_id", F.coalesce("d.status", F.lit("pending")).alias("status"), F.col("d.id").alias("source_id"), F.col("d.created_at").alias("decided_at"))
    path = f"{root or fresh_dir(spark, 'settled')}/content_status"
    write_snapshot(settled, path)
    return spark.read.schema(settled.schema).parquet(path)
