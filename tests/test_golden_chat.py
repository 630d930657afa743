"""Hand-derived expectations for chat history features and decisions."""

import datetime as dt

import pytest

from modspark.operators import chat as C
from modspark.operators import windows as W

BASE = 1_770_000_000.0


def _chat(spark, rows):
    """rows: (user, text, seconds after BASE)."""
    data = [(f"m{i:03d}", u, "ch", "g", t, [], BASE + s, dt.datetime(2026, 2, 2) + dt.timedelta(seconds=i))
            for i, (u, t, s) in enumerate(rows)]
    return spark.createDataFrame(data, "message_id string, user_id string, channel_id string, game_id string, "
                                       "text string, mentions array<string>, sent_at double, ingest_ts timestamp")


def _decide(spark, rows, profile="service"):
    return {r.message_id: r for r in C.moderate_chat(_chat(spark, rows), profile).collect()}


def test_rate_limit_from_the_eleventh(spark):
    out = _decide(spark, [("a", f"text {i}", i * 1.0) for i in range(11)])
    assert out["m010"].decision == "rejected" and out["m010"].violations == [] and out["m010"].severity == 0
    assert all(out[f"m{i:03d}"].decision == "approved" for i in range(10))


def test_exactly_sixty_seconds_no_longer_counts(spark):
    out = _decide(spark, [("a", f"text {i}", i * 6.0) for i in range(11)])
    assert all(r.decision == "approved" for r in out.values())
    assert out["m010"].user_message_count_1m == 10


def test_burst(spark):
    out = _decide(spark, [("a", f"t{i}", i * 0.1) for i in range(5)])
    assert out["m004"].is_burst_detected and out["m004"].severity == 1 and out["m004"].decision == "approved"
    same = _decide(spark, [("b", f"t{i}", 0.0) for i in range(5)])
    assert not any(r.is_burst_detected for r in same.values())


def test_repeats_need_more_than_three_distinct_hashes(spark):
    out = _decide(spark, [("a", "a", i * 10.0) for i in range(4)])
    assert [out[f"m{i:03d}"].is_repeat_message for i in range(4)] == [False, True, True, True]
    assert all(r.decision == "approved" for r in out.values())
    out = _decide(spark, [("a", t, i * 10.0) for i, t in enumerate(["a", "b", "c", "d", "A"])])
    assert out["m004"].decision == "rejected" and out["m004"].violations == ["spam"] and out["m004"].severity == 1


def test_text_signals(spark):
    rows = [("u1", "idiot stupid hate", 0.0), ("u2", "idiot stupid hate kill", 0.0), ("u3", "AAAAA", 0.0),
            ("u4", "Free Robux here", 0.0)]
    out = _decide(spark, rows)
    assert out["m000"].toxicity_score == pytest.approx(0.75) and out["m000"].decision == "approved"
    assert out["m001"].toxicity_score == pytest.approx(1.0) and out["m001"].violations == ["harassment"]
    assert out["m001"].severity == 3
    assert out["m002"].spam_score == pytest.approx(0.6) and out["m002"].decision == "approved"
    assert out["m003"].decision == "rejected" and out["m003"].violations == ["spam"] and out["m003"].severity == 2
    w = _decide(spark, rows[:1], "windowed")
    assert w["m000"].toxicity_score == pytest.approx(0.9) and w["m000"].decision == "rejected"


def test_sessions_merge_at_exactly_the_gap(spark):
    df = C.prepare(_chat(spark, [("a", "x", 0.0), ("a", "y", 120.0), ("a", "z", 240.000001)]))
    got = sorted(r.messages for r in W.sessions(df, 120).collect())
    assert got == [1, 2]


def test_late_rows_are_flagged_not_dropped(spark):
    rows = _chat(spark, [("a", "x", 100.0), ("b", "y", 90.0), ("c", "z", 89.0)])
    out = {r.message_id: r for r in W.flag_late(rows, 10.0).collect()}
    assert [out["m000"].is_late, out["m001"].is_late, out["m002"].is_late] == [False, False, True]
    assert out["m000"].lag_seconds is None and out["m002"].lag_seconds == pytest.approx(11.0)


def test_velocity_matches_a_sequential_loop(spark, sf001):
    from modspark.plans.chat import message_velocity
    from modspark.sources.tables import chat_messages
    msgs = C.prepare(chat_messages(spark, sf001)).select("message_id", "user_id", "t_us").toPandas()
    expected = {}
    for _, g in msgs.sort_values(["user_id", "t_us", "message_id"]).groupby("user_id"):
        v, prev_t = 0.0, None
        for r in g.itertuples():
            prev_v = v
            if prev_t is not None:
                gap = (r.t_us - prev_t) / 1e6
                if gap > 0:
                    v = 0.3 / gap + 0.7 * v
            expected[r.message_id] = (v, prev_v)
            prev_t = r.t_us
    got = message_velocity(spark, sf001).collect()
    assert len(got) == len(expected)
    for r in got:
        v, pv = expected[r.message_id]
        assert r.velocity == pytest.approx(v, rel=1e-9, abs=1e-12)
        assert r.prev_velocity == pytest.approx(pv, rel=1e-9, abs=1e-12)
