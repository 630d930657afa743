"""Reports on how well moderation decisions hold: appeals, agreement between
moderators, relapses after sanctions and what score thresholds would catch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modspark.sources.tables import read_table

SCORES = ("toxicity", "spam_probability", "hate_speech", "harassment", "violence", "adult_content")
SANCTIONS = ("warning", "mute", "ban")
RELAPSE_US = 30 * 86_400 * 1_000_000


def appeal_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Appeals and overturned appeals per decision source, tier and violation type.

    A result counts once under each of its violation types, or under null without any."""
    types = F.array_distinct(F.array_compact("violations"))
    one = F.when(F.size(types) > 0, types).otherwise(F.array(F.lit(None).cast("string")))
    rows = read_table(spark, base, "mod_results").select("decision_source", "tier_processed", "is_appealed", "appeal_result",
                                                         F.explode(one).alias("violation_type"))
    counts = rows.groupBy("decision_source", "tier_processed", "violation_type").agg(
        F.count("*").alias("results"), F.count_if("is_appealed").alias("appealed"),
        F.count_if(F.col("is_appealed") & (F.col("appeal_result") == "overturned")).alias("overturned"))
    return counts.withColumns({"appeal_rate": F.col("appealed") / F.col("results"),
                               "overturn_rate": F.when(F.col("appealed") > 0, F.col("overturned") / F.col("appealed"))})


def _newest_verdicts(verdicts: DataFrame, *keys: str) -> DataFrame:
    return verdicts.groupBy(*keys).agg(F.max_by("decision", F.struct("created_at", "id")).alias("decision"))


def moderator_agreement(spark: SparkSession, base: str) -> DataFrame:
    """How often two moderators who decided the same content decided alike."""
    last = _newest_verdicts(read_table(spark, base, "review_verdicts"), "content_id", "moderator_id")
    a = last.select("content_id", F.col("moderator_id").alias("moderator_a"), F.col("decision").alias("x"))
    b = last.select("content_id", F.col("moderator_id").alias("moderator_b"), F.col("decision").alias("y"))
    both = a.join(b, "content_id").where("moderator_a < moderator_b")
    return (both.groupBy("moderator_a", "moderator_b").agg(F.count("*").alias("shared"), F.count_if(F.col("x") == F.col("y")).alias("agreed"))
                .withColumn("agreement", F.col("agreed") / F.col("shared")))


def repeat_offenders(spark: SparkSession, base: str) -> DataFrame:
    """Sanctions after which the user violated the rules again within 30 days.

    The next violation is looked up within spans of 30 days, or as the first of the
    next span, so a user with many violations is handled by many tasks."""
    log = read_table(spark, base, "violations_log")
    span = F.floor(F.unix_micros("created_at") / RELAPSE_US)
    times = log.groupBy("user_id", "created_at").agg(F.min("id").alias("id")).withColumn("span", span)
    first = times.groupBy("user_id", (F.col("span") - 1).alias("span")).agg(F.min(F.struct("created_at", "id")).alias("following"))
    later = F.lead(F.struct("created_at", "id")).over(Window.partitionBy("user_id", "span").orderBy("created_at"))
    following = (times.withColumn("later", later).join(first, ["user_id", "span"], "left")
                      .select("user_id", F.col("created_at").alias("sanctioned_at"), F.coalesce("later", "following").alias("relapse")))
    gap = F.unix_micros("relapse.created_at") - F.unix_micros("sanctioned_at")
    sanctions = log.where(F.col("action_taken").isin(*SANCTIONS)).select(
        F.col("id").alias("sanction_id"), "user_id", F.col("action_taken").alias("sanction"), F.col("created_at").alias("sanctioned_at"))
    return (sanctions.join(following, ["user_id", "sanctioned_at"]).where(gap <= RELAPSE_US)
                     .select("sanction_id", "user_id", "sanction", "sanctioned_at", F.col("relapse.id").alias("relapse_id"),
                             F.col("relapse.created_at").alias("relapsed_at"), (gap / 3_600_000_000).alias("hours_to_relapse")))


def score_thresholds(spark: SparkSession, base: str) -> DataFrame:
    """Precision and recall of each model score at each threshold, against reviewers' verdicts."""
    truth = _newest_verdicts(read_table(spark, base, "review_verdicts"), "content_id").where("decision in ('approved', 'rejected')")
    results = read_table(spark, base, "mod_results").select(F.col("id").alias("moderation_result_id"), "content_id")
    items = (read_table(spark, base, "model_scores").select("moderation_result_id", *SCORES)
             .join(results, "moderation_result_id").join(truth, "content_id")
             .select((F.col("decision") == "rejected").alias("bad"), *SCORES))
    # Items are counted by hundredths first; thresholds then add up at most 101 counts.
    counts = (items.unpivot(["bad"], list(SCORES), "score", "value").where("value is not null")
                   .groupBy("score", F.floor(F.col("value") * 100).alias("hundredth"))
                   .agg(F.count("*").alias("n"), F.count_if("bad").alias("n_bad")))
    grid = (items.agg(F.count_if("bad").alias("all_bad"))
                 .select("all_bad", F.explode(F.array(*map(F.lit, SCORES))).alias("score"))
                 .select("all_bad", "score", F.explode(F.sequence(F.lit(0), F.lit(100))).alias("at")))
    sums = (grid.join(counts, (grid.score == counts.score) & (counts.hundredth >= grid["at"]), "left")
                .groupBy(grid.score, "at", "all_bad")
                .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("flagged"), F.coalesce(F.sum("n_bad"), F.lit(0)).alias("caught")))
    return sums.select("score", (F.col("at") / 100).cast("decimal(3,2)").alias("threshold"), "flagged", "caught",
                       F.when(F.col("flagged") > 0, F.col("caught") / F.col("flagged")).alias("precision"),
                       F.when(F.col("all_bad") > 0, F.col("caught") / F.col("all_bad")).alias("recall"))
