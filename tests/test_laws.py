"""Laws and brute-force checks for the jobs whose output is not a plain query."""

import datetime as dt
import json
import os
import random
import shutil
import tempfile

import pytest

from modspark.operators import chat as C
from modspark.operators import sequence as S
from modspark.sources.tables import chat_messages


def _tokens(text):
    import regex
    return set(regex.findall(r"[\p{L}\p{N}]+", text.lower()))


def test_trailing_counts_do_not_depend_on_bucket_size(spark, sf001):
    df = C.prepare(chat_messages(spark, sf001))
    a = S.trailing_counts(df, "user_id", "t_us", "message_id", {"c": 60})
    b = S.trailing_counts(df, "user_id", "t_us", "message_id", {"c": 60}, cell_us=7 * S.US, group_us=70 * S.US)
    cols = ["message_id", "c"]
    assert a.select(cols).exceptAll(b.select(cols)).count() == 0
    p1 = S.add_positions(df, "user_id", "t_us", "message_id", bucket_us=60 * S.US).select("message_id", "pos")
    p2 = S.add_positions(df, "user_id", "t_us", "message_id", bucket_us=86400 * S.US).select("message_id", "pos")
    assert p1.exceptAll(p2).count() == 0


def test_positions_with_several_tie_columns(spark):
    # Made-up rows: one hot key spread over many hour buckets, with equal
    # times broken by two tie columns, and a few small keys.
    rows = [("hot", (i // 3) * 1_200_000_000, i % 3, 10 - i % 5) for i in range(60)]
    rows += [(f"k{i}", 5, 1, i) for i in range(5)] + [("k0", 5, 0, 9)]
    df = spark.createDataFrame(rows, "k string, t long, a int, b int")
    got = S.add_positions(df, "k", "t", ("a", "b"), bucket_us=3600 * S.US, out="pos")
    expected = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2], r[3]))
        for i, r in enumerate(ordered, start=1):
            expected[r] = i
    for r in got.collect():
        assert r.pos == expected[(r.k, r.t, r.a, r.b)]


def _windowed_by_hand(rows):
    """Decisions of the windowed profile, message by message in order of arrival."""
    out, users = {}, {}
    for r in sorted(rows, key=lambda r: (r.ingest_ts, r.message_id)):
        if r.message_id in out:
            continue
        text = r.text or ""
        u = users.setdefault(r.user_id, {"v": 0.0, "last": None, "texts": [], "minutes": {}})
        minute = int(r.sent_at // 60)
        n = u["minutes"][minute] = u["minutes"].get(minute, 0) + 1
        tenths = 4 * (text.count("http") > 2) + 3 * (bool(text) and sum(c.isupper() for c in text) > 0.7 * len(text)) + 3 * (u["v"] > 1)
        toxic = min(10, 3 * sum(w in text.lower() for w in ("hate", "stupid", "idiot", "kill")))
        if u["last"] is not None and r.sent_at > u["last"]:
            u["v"] = 0.3 / (r.sent_at - u["last"]) + 0.7 * u["v"]
        u["last"] = r.sent_at
        repeat = text.lower() in u["texts"][-100:]
        u["texts"].append(text.lower())
        rules = [("spam", 2, tenths > 7), ("harassment", 3, toxic > 8), ("spam", 1, repeat)]
        out[r.message_id] = ("rejected" if tenths > 7 or toxic > 8 or n > 10 else "approved",
                             max([0] + [s for _, s, on in rules if on]), [x for x, _, on in rules if on], n)
    return out


def test_trailing_counts_of_one_user_who_floods_an_hour(spark):
    rng = random.Random(9)
    times = sorted(rng.randrange(0, 3600 * 4) * 250_000 for _ in range(3000))
    rows = [("flood", t, f"{k:05}") for k, t in enumerate(times)] + [("calm", 5, "a"), ("calm", 60 * S.US + 5, "b"), ("calm", 61 * S.US, "c")]
    df = spark.createDataFrame(rows, "u string, t long, id string")
    found = {(r.u, r.id): (r.one, r.five) for r in S.trailing_counts(df, "u", "t", "id", {"one": 60, "five": 300}).collect()}
    count = lambda k, span: sum(times[k] - span * S.US < t for t in times[:k + 1])
    assert found == {("flood", f"{k:05}"): (count(k, 60), count(k, 300)) for k in range(len(times))} | {
        ("calm", "a"): (1, 1), ("calm", "b"): (1, 2), ("calm", "c"): (2, 3)}


def test_a_link_inside_a_link_is_seen(spark):
    from modspark.operators.triage import flag_blocked_domains

    texts = ["see http://a?u=http://spam-domain.net", "https://www.Example.org/x http://b.org", None]
    rows = flag_blocked_domains(spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, text_content string")).orderBy("k").collect()
    assert [r.hosts for r in rows] == [["a?u=http:", "spam-domain.net"], ["example.org", "b.org"], []]
    assert [r.is_blocked for r in rows] == [True, False, False]


def test_whole_second_waits_are_not_cut_short(spark, tmp_path):
    from modspark.plans.reports import sla_metrics

    # Waits that lose a second when they pass through minutes as a double.
    waits = [s for s in range(1, 20_000) if int(s / 60 * 60) < s][:5]
    start = dt.datetime(2026, 3, 1)
    rows = [(f"t{k}", k + 1, start + dt.timedelta(days=1), start, start + dt.timedelta(seconds=s)) for k, s in enumerate(waits)]
    spark.createDataFrame(rows, "id string, priority int, sla_deadline timestamp, created_at timestamp, completed_at timestamp").write.parquet(
        str(tmp_path / "review_tasks.parquet"))
    found = {r.priority: (r.avg_wait_seconds, r.max_wait_seconds) for r in sla_metrics(spark, str(tmp_path)).where("period = 'hour'").collect()}
    assert waits and found == {k + 1: (s, s) for k, s in enumerate(waits)}


def test_refreshed_mart_keeps_older_hours_and_may_start_empty(spark, data_root):
    from modspark.plans.marts import hourly
    from modspark.plans.storage import refresh_hourly_mart

    base = os.path.join(data_root, "sf0.001")
    start, middle, end = (dt.datetime(2026, *x, tzinfo=dt.timezone.utc) for x in ((1, 1), (2, 15), (3, 2)))
    cols = ["metric_hour", "total_content", "approved_count", "rejected_count"]
    whole = {tuple(r) for r in hourly(spark, base).where("metric_hour < '2026-03-02'").select(cols).collect()}
    assert {tuple(r) for r in refresh_hourly_mart(spark, base, start, end).select(cols).collect()} == whole
    assert {tuple(r) for r in refresh_hourly_mart(spark, base, middle, end).select(cols).collect()} == whole
