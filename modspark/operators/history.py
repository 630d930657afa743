"""What was known about an author when a post was made.

Every value counts only what happened strictly before the post, so later decisions
and violations never change how an earlier post is judged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modspark import policy
from modspark.operators import reputation as U
from modspark.operators import sequence as S
from modspark.session import scratch_table

LIST = 512  # violations of a user that are looked through for each post
LEVELS = 22  # 2^22 days are more than any two timestamps lie apart
RECENT_US = 30 * U.DAY_US


def first_arrivals(posts: DataFrame) -> DataFrame:
    """(content_id, user_id, posted_at): author and time of each post, from its first copy to arrive.

    Of copies that arrive together the one with the larger author counts, then the later one."""
    row = F.struct("user_id", "created_at", "received_at")
    order = F.struct(-F.unix_micros("received_at"), F.col("user_id"), F.col("created_at"))
    return (posts.groupBy("content_id").agg(F.max_by(row, order).alias("r"))
                 .select("content_id", "r.user_id", F.coalesce("r.created_at", "r.received_at").alias("posted_at")))


def _blocks(at: Column, upto: Column, before: bool) -> Column:
    """(level, end) of blocks of 2^level days, as an array.

    With ``before`` they make up the days from 0 to ``at``, at most one for each level;
    otherwise they are all blocks that hold the day ``at`` and end by ``upto``."""
    def block(level: int) -> Column:
        number = F.shiftright(at, level)
        end = F.shiftleft(number if before else number + 1, level)
        return F.when((number % 2 == int(before)) & (end <= upto), F.struct(F.lit(level).alias("level"), end.alias("end")))

    return F.array_compact(F.array(*[block(level) for level in range(LEVELS)]))


def _many_before(posts: DataFrame, events: DataFrame, span: DataFrame) -> DataFrame:
    """(content_id, impact, recent) for users with many violations, without pairing them with posts.

    Decay goes by whole days, so a violation of an earlier day weighs a day less if it
    came later in the day than the post. The days before a post are put together from
    few blocks, and in each of them sums run over the time of day. ``span`` has the
    ``first`` day of each user and the number of ``days`` from there to the last."""
    def dated(rows: DataFrame) -> DataFrame:
        time = F.pmod("at", F.lit(U.DAY_US))
        return rows.join(span, "user_id").withColumns({"time": time, "day": ((F.col("at") - time) / U.DAY_US).cast("int") - F.col("first")})

    posts, events = dated(posts), dated(events).where("severity is not null")
    probe = lambda at, n, severity: F.struct(at.alias("at"), F.lit(n).alias("of_n"), F.lit(severity).alias("of_severity"))
    at = F.col("at")
    probes = posts.select("content_id", "user_id", F.explode(F.array(probe(at, 1, 10), probe(at - RECENT_US + 1, -1, 0), probe(at - F.col("time"), 0, -10))).alias("p"))
    counted = S.sums_before(probes.select("content_id", "user_id", "p.*"), events.select("user_id", "at", F.lit(1).alias("n"), "severity"), "user_id", "at", ("n", "severity"))
    today = counted.select("content_id", (F.col("of_severity") * F.col("severity")).cast("double").alias("impact"), (F.col("of_n") * F.col("n")).alias("recent"))

    key = F.struct("user_id", "b.level", "b.end").alias("block")
    weight = 10.0 * F.col("severity") * F.exp((F.col("day") - F.col("b.end")) / policy.DECAY_DAYS)
    weights = (events.withColumn("b", F.explode(_blocks(F.col("day"), F.col("days"), False))).select(key, "time", weight.alias("weight")))
    totals = weights.groupBy("block").agg(F.sum("weight").alias("total"))
    earlier = F.greatest(F.lit(0), F.least("day", "days"))
    probes = (posts.withColumn("b", F.explode(_blocks(earlier, F.col("days"), True)))
                   .select("content_id", key, (F.col("time") + 1).alias("time"), (F.col("day") - F.col("b.end")).alias("since")).join(totals, "block"))
    day = 1 / policy.DECAY_DAYS
    impact = F.exp(-F.col("since") * day) * (F.col("weight") + F.exp(F.lit(day)) * (F.col("total") - F.col("weight")))
    before = S.sums_before(probes, weights, "block", "time", ("weight",)).select("content_id", impact.alias("impact"), F.lit(0).cast("long").alias("recent"))
    return today.unionByName(before)


def violations_before(posts: DataFrame, violations: DataFrame) -> DataFrame:
    """(content_id, impact, recent) of ``posts`` whose author had violations before.

    ``impact`` is their decayed sum, at most 100; ``recent`` counts those of the last 30
    days. Up to ``LIST`` violations of a user are looked through for each post; for
    users with more, whose posts are many too, sums are kept instead."""
    events = violations.select("user_id", F.unix_micros("created_at").alias("at"), "severity")
    day = lambda t: F.floor(t / U.DAY_US).cast("int")
    many = scratch_table(events.groupBy("user_id").agg(F.count("*").alias("n"), day(F.min("at")).alias("first"), day(F.max("at")).alias("last"))
                               .where(F.col("n") > LIST).select("user_id", "first", (F.col("last") - F.col("first") + 1).alias("days")), "many-violations")
    lists = events.join(many, "user_id", "left_anti").groupBy("user_id").agg(F.collect_list(F.struct("at", "severity")).alias("vs"))
    decayed = lambda total, x: total + 10.0 * x["severity"] * F.exp(-F.floor((F.col("at") - x["at"]) / U.DAY_US) / policy.DECAY_DAYS)
    dated = posts.select("content_id", "user_id", F.unix_micros("posted_at").alias("at"))
    few = (dated.join(lists, "user_id").withColumn("vs", F.filter("vs", lambda x: x["at"] < F.col("at")))
                .select("content_id", F.aggregate("vs", F.lit(0.0), decayed).alias("impact"),
                        F.size(F.filter("vs", lambda x: x["at"] > F.col("at") - RECENT_US)).cast("long").alias("recent")))
    found = few.unionByName(_many_before(dated, events, many))
    return found.groupBy("content_id").agg(F.least(F.lit(100.0), F.sum("impact")).alias("impact"), F.sum("recent").alias("recent"))


def decisions_before(posts: DataFrame, results: DataFrame) -> DataFrame:
    """(content_id, approved, rejected): earlier results for any post of the author."""
    authors = posts.where("user_id is not null").select("content_id", "user_id", F.unix_micros("posted_at").alias("at"))
    events = (results.join(authors.select("content_id", "user_id"), "content_id")
                     .select("user_id", F.unix_micros("created_at").alias("at"), (F.col("decision") == "approved").cast("long").alias("approved"),
                             (F.col("decision") == "rejected").cast("long").alias("rejected")))
    return S.sums_before(authors, events, "user_id", "at", ("approved", "rejected")).select("content_id", "approved", "rejected")


def reputation_at_post(posts: DataFrame, accounts: DataFrame, results: DataFrame, violations: DataFrame) -> DataFrame:
    """(content_id, user_id, posted_at, score, risk_level) of every post, as its author stood then.

    ``posts`` comes from :func:`first_arrivals`. The community standing has no history
    and counts as the default. Authors without an account have 50, normal."""
    known = (posts.join(accounts.select(F.col("id").alias("user_id"), F.col("created_at").alias("joined")), "user_id", "left")
                  .join(violations_before(posts, violations), "content_id", "left").join(decisions_before(posts, results), "content_id", "left"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("double")
    decided = count("approved") + count("rejected")
    rate = F.when(decided == 0, 1.0).otherwise(count("approved") / decided)
    age = F.greatest(F.lit(0), U.whole_days(F.col("joined"), F.col("posted_at")))
    score = U.score_of(rate, age, count("impact"), F.lit(policy.DEFAULT_STANDING))
    scored = known.withColumn("score", F.when(F.col("joined").isNull(), 50.0).otherwise(score))
    level = F.when(F.col("joined").isNull(), "normal").otherwise(U.classify_risk(F.col("score"), count("recent")))
    return scored.select("content_id", "user_id", "posted_at", "score", level.alias("risk_level"))
