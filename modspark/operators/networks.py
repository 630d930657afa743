"""Networks of accounts that repeatedly post the same texts.

Two accounts are linked when both posted at least two of the same texts. Links are
found without listing the accounts of a text in pairs: each pair of texts of an account
is a key, and the accounts under a key hang on the smallest of them. That grows with the
square of an account's texts, so accounts with many are compared text by text instead;
there can't be many of those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modspark.operators.components import connected_components
from modspark.operators.similarity import TOKEN_PATTERN
from modspark.session import scratch_table

MIN_TOKENS = 5
MANY_TEXTS = 64  # an account with more is compared text by text


def posted_texts(posts: DataFrame) -> DataFrame:
    """(user_id, text) of all different texts of each account; a text is a digest of its tokens.

    Posts without a user and texts of fewer than five tokens are left out."""
    tokens = F.regexp_extract_all(F.lower("text_content"), F.lit(TOKEN_PATTERN), 0)
    return (posts.where("user_id is not null").select("user_id", tokens.alias("tokens")).where(F.size("tokens") >= MIN_TOKENS)
                 .select("user_id", F.md5(F.array_join("tokens", " ")).alias("text")).distinct())


def _links(posted: DataFrame, many: int) -> DataFrame:
    """Links (a, b) that join the same accounts as all links do."""
    shared = posted.join(posted.groupBy("text").count().where("count > 1").select("text"), "text", "left_semi")
    sizes = shared.groupBy("user_id").agg(F.count("*").alias("texts")).where("texts > 1")
    shared = scratch_table(shared.join(sizes, "user_id"), "shared-texts")

    earlier = lambda text, i: F.transform(F.slice("own", 1, i), lambda other: F.struct(other.alias("x"), text.alias("y")))
    few = shared.where(F.col("texts") <= many).groupBy("user_id").agg(F.sort_array(F.collect_list("text")).alias("own"))
    keys = scratch_table(few.select("user_id", F.explode(F.flatten(F.transform("own", earlier))).alias("pair")).select("user_id", "pair.*"), "text-pairs")
    smallest = keys.groupBy("x", "y").agg(F.min("user_id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    stars = keys.join(smallest, ["x", "y"]).where("user_id > b").select(F.col("user_id").alias("a"), "b").distinct()

    busy = shared.where(F.col("texts") > many).select(F.col("user_id").alias("a"), "text")
    others = shared.select(F.col("user_id").alias("b"), "text")
    return stars.unionByName(busy.join(others, "text").where("a != b").groupBy("a", "b").count().where("count > 1").select("a", "b"))


def linked_accounts(posts: DataFrame, many: int = MANY_TEXTS) -> DataFrame:
    """(user_id, network_id, network_accounts, shared_texts) of every account in a network.

    ``posts`` (user_id, text_content) may hold repeated rows. A network is named by its
    smallest user_id. ``shared_texts`` counts an account's texts that another account of
    the network posted too. ``many`` changes how links are found, not which accounts are joined."""
    posted = scratch_table(posted_texts(posts), "posted-texts")
    joined = connected_components(_links(posted, many)).select(F.col("id").alias("user_id"), F.col("component").alias("network_id"))
    members = joined.unionByName(joined.select(F.col("network_id").alias("user_id"), "network_id").distinct())
    texts = scratch_table(posted.join(members, "user_id"), "network-texts")
    common = texts.groupBy("network_id", "text").count().where("count > 1").select("network_id", "text")
    shared = texts.join(common, ["network_id", "text"]).groupBy("user_id", "network_id").agg(F.count("*").alias("shared_texts"))
    sizes = members.groupBy("network_id").agg(F.count("*").alias("network_accounts"))
    return shared.join(sizes, "network_id").select("user_id", "network_id", "network_accounts", "shared_texts")
