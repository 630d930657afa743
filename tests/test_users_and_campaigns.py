"""Campaigns, erasure, the rejection model and values as of each post."""

import math
import os
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from modspark.operators import history
from modspark.operators.campaigns import spam_campaigns
from modspark.operators.erasure import without_names
from modspark.plans import content, users
from modspark.sources.tables import content_events, read_table
from test_laws import _tokens


def check_campaigns(spark, posts):
    """All bounds on the campaigns of ``posts`` (content_id, user_id, text)."""
    frame = spark.createDataFrame(posts, "content_id string, user_id string, text_content string")
    found = {r.content_id: r for r in spam_campaigns(frame).collect()}
    sets = {i: _tokens(t) for i, _, t in posts if len(re.findall(r"[^\W_]+", t or "")) >= 5}
    groups, near, together = {}, 0, 0
    for i, r in found.items():
        groups.setdefault(r.campaign_id, []).append(i)
    for a, b in combinations(sets, 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        same = a in found and b in found and found[a].campaign_id == found[b].campaign_id
        assert same or j < 0.95
        near += j >= 0.8
        together += j >= 0.8 and same
    assert together >= 0.9 * near
    for name, members in groups.items():
        assert name == min(members) and len(members) > 1
        accounts = {u for i, u, _ in posts if i in members and u is not None}
        assert {(found[i].campaign_posts, found[i].campaign_accounts) for i in members} == {(len(members), len(accounts))}
        reached, left = {members[0]}, set(members[1:])
        while left:
            step = {b for b in left if any(2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b]) for a in reached)}
            assert step
            reached, left = reached | step, left - step
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_campaigns_of_posts(spark, data_root, folder):
    posts = content_events(spark, os.path.join(data_root, folder)).select("content_id", "user_id", "text_content").collect()
    assert check_campaigns(spark, [tuple(r) for r in posts])


def test_a_flood_of_variants_is_one_campaign(spark):
    # Made up for the test: one text with a word changed each time, one repeated as it is, and others.
    words = [f"word{k}" for k in range(60)]
    posts = [(f"v{k:03d}", f"u{k % 7}", " ".join([*words[:k % 60], f"new{k}", *words[k % 60 + 1:]])) for k in range(150)]
    posts += [(f"c{k:03d}", None if k % 2 else "u1", "Buy  it now, buy it HERE!") for k in range(150)]
    posts += [(f"o{k:03d}", "u2", " ".join(f"other{k}x{i}" for i in range(9))) for k in range(50)] + [("short", "u", "just four words here")]
    found = check_campaigns(spark, posts)
    assert len(found) == 300 and len({r.campaign_id for r in found.values()}) == 2


def test_a_second_erasure_changes_nothing(spark, data_root, tmp_path):
    for folder in ("sf0.01", "odd"):
        first = users.erase_user_data(spark, os.path.join(data_root, folder), root=str(tmp_path / folder)).collect()
        gone = read_table(spark, os.path.join(data_root, folder), "accounts").where("not is_active").select("id")
        again = users.erase_user_data(spark, str(tmp_path / folder), gone, str(tmp_path / f"{folder}-again")).collect()
        assert {(r.table_name, r.kept_rows, 0, 0) for r in first} == {tuple(r) for r in again} and len(first) == 11
        chat = read_table(spark, str(tmp_path / folder), "chat_log").select(F.explode("mentions").alias("id"))
        assert chat.join(gone, "id", "left_semi").count() == 0


def test_rows_that_name_nobody_stay_spread(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        gone = spark.createDataFrame([("u1",)], "id string")
        for kind, named, rest in (("array<string>", "array('u1', 'u2')", "array('u2')"), ("string", "'u1'", None)):
            nobody = "array()" if rest else "null"
            rows = spark.range(0, 4000, 1, 8).selectExpr("id", f"cast(if(id % 100 = 0, {named}, {nobody}) as {kind}) as names")
            found = without_names(rows, "names", gone).select("*", F.spark_partition_id().alias("task")).collect()
            assert {r.id for r in found if r._changed} == set(range(0, 4000, 100)) and len(found) == 4000
            assert all(r.names == (["u2"] if rest and r._changed else [] if rest else None) for r in found)
            assert max(Counter(r.task for r in found).values()) < 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_later_events_change_no_earlier_reputation(spark, sf001):
    table = lambda name: read_table(spark, sf001, name)
    posts = history.first_arrivals(table("posts"))
    early = F.col("created_at") < "2026-02-12"
    whole = history.reputation_at_post(posts, table("accounts"), table("mod_results"), table("violations_log"))
    part = history.reputation_at_post(posts, table("accounts"), table("mod_results").where(early), table("violations_log").where(early))
    before = lambda df: {(r.content_id, round(r.score, 9), r.risk_level) for r in df.where("posted_at <= '2026-02-12'").collect()}
    assert before(whole) == before(part) and len(before(part)) > 100


def test_long_lists_of_violations_add_up(spark, sf001, monkeypatch):
    posts, violations = history.first_arrivals(read_table(spark, sf001, "posts")), read_table(spark, sf001, "violations_log")
    values = lambda: {(r.content_id, round(r.impact, 6), r.recent) for r in history.violations_before(posts, violations).collect()}
    whole = values()
    monkeypatch.setattr(history, "LIST", 2)
    assert values() == whole


def test_sums_of_violations_equal_a_count_of_each(spark, monkeypatch):
    day, month, start = 86_400_000_000, 30 * 86_400_000_000, 1_700_000_000_000_000
    steps = [k * day // 4 + d for k in range(0, 300, 7) for d in (-1, 0, 1)]  # exact days and months apart, and just beside them
    violations = [(f"u{k % 2}", start + t, k % 4 + 1) for k, t in enumerate(steps)]
    posts = [(f"p{k}", f"u{k % 3}", start + t + k % 5 * day) for k, t in enumerate(steps)]
    want = {}
    for post, user, now in posts:
        ages = [(now - at, severity) for u, at, severity in violations if u == user and at < now]
        if user != "u2":
            want[post] = (round(min(100.0, sum(10 * s * math.exp(-(age // day) / 90) for age, s in ages)), 6), sum(age < month for age, _ in ages))
    monkeypatch.setattr(history, "LIST", 0)
    posts = spark.createDataFrame(posts, "content_id string, user_id string, at long").withColumn("posted_at", F.timestamp_micros("at"))
    violations = spark.createDataFrame(violations, "user_id string, at long, severity int").select(F.uuid().alias("id"), "user_id", F.timestamp_micros("at").alias("created_at"), "severity")
    assert {r.content_id: (round(r.impact, 6), r.recent) for r in history.violations_before(posts, violations).collect()} == want


def test_a_later_violation_changes_no_earlier_decision(spark, sf001, tmp_path):
    tables = ("posts", "accounts", "reputations", "violations_log")
    for name in tables:
        rows = read_table(spark, sf001, name)
        if name == "violations_log":
            rows = rows.where("created_at < '2026-02-12'")
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    early = content_events(spark, sf001).where("coalesce(created_at, received_at) < '2026-02-12'").select("content_id")
    decided = lambda base: {(r.content_id, r.decision, r.risk_level) for r in content.moderate_with_feedback(spark, base).join(early, "content_id", "left_semi").collect()}
    assert decided(sf001) == decided(str(tmp_path))


def test_rejection_scores_of_posts(spark, sf001):
    rows = content.train_rejection_model(spark, sf001).collect()
    assert rows and all(0 <= r.score <= 1 and r.label in (0, 1) for r in rows)
