"""Spam campaigns: groups of posts with nearly the same text.

Groups are found without listing their pairs. Sets of tokens that share a MinHash
band are compared with one of them, the hub; those unlike it choose a new hub.
That joins nearly all similar sets in stars. Sets that are almost equal but still
apart are then found by their equal parts, which skips every key whose sets lie in
one campaign already. A flood of k copies or variants thus costs about k comparisons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modspark.operators.components import connected_components
from modspark.operators.similarity import SKETCH, band_keys, close_pairs, distinct_sets, may_reach, part_keys, token_sets, verified
from modspark.session import scratch_table

HUBS = 3  # chosen in turn within a band
CHAIN = 0.5  # least similarity of a post with the hub that brings it into a campaign


def _stars(distinct: DataFrame) -> DataFrame:
    """Links (a, b) of sets with hubs of their bands."""
    left, links = band_keys(distinct), None
    for _ in range(HUBS):
        hub = F.min(F.struct(*SKETCH)).over(Window.partitionBy("key"))
        pairs = scratch_table(left.withColumn("hub", hub).where("no > hub.no"), "campaign-pairs").alias("x")
        near = pairs.where(may_reach("x", "x.hub", CHAIN)).select(F.col("hub.no").alias("a"), F.col("no").alias("b")).distinct()
        found = scratch_table(verified(distinct, near, CHAIN).select("a", "b"), "campaign-links")
        links = found if links is None else links.unionByName(found)
        left = pairs.join(found, (F.col("hub.no") == found["a"]) & (F.col("no") == found["b"]), "left_anti").select("key", *SKETCH)
    return links


def similar_groups(sets: DataFrame, surely: float = 0.95) -> DataFrame:
    """(set_id, group) of the distinct ``sets`` (set_id, tokens).

    Sets with a Jaccard similarity of ``surely`` or more are always together, those
    with 0.8 nearly always. Every set is joined to its group by a chain of sets with
    a similarity of ``CHAIN`` or more."""
    distinct = distinct_sets(sets)
    stars = _stars(distinct)
    group = connected_components(stars).select(F.col("id").alias("no"), F.col("component").alias("group"))
    placed = distinct.join(group, "no", "left").withColumn("group", F.coalesce("group", "no"))
    near = close_pairs(part_keys(distinct, surely).join(placed.select("no", "group"), "no"), surely)
    found = connected_components(stars.unionByName(verified(distinct, near, surely).select("a", "b")))
    return (distinct.select("no", "set_id").join(found.withColumnRenamed("id", "no"), "no", "left")
                    .select("set_id", F.coalesce("component", "no").alias("group")))


def spam_campaigns(posts: DataFrame) -> DataFrame:
    """(content_id, campaign_id, campaign_posts, campaign_accounts) of the posts in a campaign.

    ``posts`` (content_id, user_id, text_content) has one row for each post. A campaign
    has two posts at least and is named by its smallest content_id. Texts of fewer than
    five tokens belong to none."""
    sets = token_sets(posts)
    grouped = (sets.select("content_id", "set_id").join(similar_groups(sets), "set_id").select("content_id", "group"))
    rows = scratch_table(grouped.join(posts.select("content_id", "user_id"), "content_id"), "campaign-posts")
    campaigns = (rows.groupBy("group").agg(F.min("content_id").alias("campaign_id"), F.count("*").alias("campaign_posts"),
                                           F.count_distinct("user_id").alias("campaign_accounts")).where("campaign_posts > 1"))
    return rows.join(campaigns, "group").select("content_id", "campaign_id", "campaign_posts", "campaign_accounts")
