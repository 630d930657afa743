"""Jobs about users: what was known about an author, sanctions in force, erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modspark.operators import history as H
from modspark.operators import networks
from modspark.operators import sequence as S
from modspark.operators.erasure import ERASED_BY, erase_users
from modspark.session import fresh_dir
from modspark.sources.tables import read_table


def author_reputation_at_post(spark: SparkSession, base: str) -> DataFrame:
    """The reputation that each post's author had when it was made."""
    table = lambda name: read_table(spark, base, name)
    return H.reputation_at_post(H.first_arrivals(table("posts")), table("accounts"), table("mod_results"), table("violations_log"))


def erase_user_data(spark: SparkSession, base: str, users: DataFrame | None = None, root: str | None = None) -> DataFrame:
    """Write all tables without ``users`` (ids; by default those of inactive accounts) and report what went.

    The tables land under ``root``, a new folder by default."""
    tables = {name: read_table(spark, base, name) for name in ERASED_BY}
    if users is None:
        users = tables["accounts"].where(~F.col("is_active")).select("id")
    return erase_users(tables, users, root or fresh_dir(spark, "without-erased-users"))


def sanction_breaches(spark: SparkSession, base: str) -> DataFrame:
    """Posts and chat messages that a user sent while muted or banned by a moderator."""
    tasks = read_table(spark, base, "review_tasks").groupBy("id").agg(F.max("user_id").alias("user_id"))
    verdicts = read_table(spark, base, "review_verdicts").join(tasks.withColumnRenamed("id", "task_id"), "task_id")
    start, hour = F.unix_micros("created_at"), 3600 * S.US
    sanction = lambda on, length, banned: F.when(on, F.struct(F.lit(banned).alias("banned"), (start + F.col(length) * F.lit(hour * (24 if banned else 1))).alias("until")))
    sanctions = F.array_compact(F.array(sanction(F.col("user_muted"), "mute_duration_hours", False), sanction(F.col("user_banned"), "ban_duration_days", True)))
    in_force = verdicts.select("user_id", "id", start.alias("since"), F.explode(sanctions).alias("s")).select("user_id", "id", "since", "s.*")
    item = lambda source, rows, key, at: rows.select(F.lit(source).alias("source"), F.col(key).alias("item_id"), "user_id", at.alias("at"))
    items = (item("post", read_table(spark, base, "posts"), "content_id", F.unix_micros("created_at"))
             .unionByName(item("chat", read_table(spark, base, "chat_log"), "message_id", S.micros_of_seconds("sent_at"))).where("at is not null"))
    during = items.join(in_force, "user_id").where("since <= at and (until is null or at < until)")
    return during.groupBy("source", "item_id", "user_id").agg(F.bool_or("banned").alias("banned"), F.max_by("id", F.struct("since", "id")).alias("verdict_id"))


def linked_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Networks of accounts that repeatedly posted the same texts, to act on each as a whole."""
    return networks.linked_accounts(read_table(spark, base, "posts").select("user_id", "text_content"))
