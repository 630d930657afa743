"""Hand-derived expectations for reputation, risk levels, sanctions and SLAs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from modspark.operators import marts as M
from modspark.operators import reputation as U

AS_OF = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _scores(spark, ages_days, violations=()):
    acc = spark.createDataFrame([(f"u{i}", AS_OF - dt.timedelta(days=a)) for i, a in enumerate(ages_days)],
                                "id string, created_at timestamp")
    reps = spark.createDataFrame([], "user_id string, community_standing decimal(5,2), last_updated timestamp")
    counters = spark.createDataFrame([], "user_id string, approved_posts long, rejected_posts long, "
                                         "violations_last_30_days long")
    v = spark.createDataFrame(list(violations), "user_id string, severity int, created_at timestamp")
    return {r.user_id: r for r in U.reputation_scores(acc, reps, counters, U.violation_impact(v, AS_OF), AS_OF).collect()}


def test_new_and_aged_clean_accounts(spark):
    s = _scores(spark, [0, 182, 183, 365])
    assert s["u0"].score == pytest.approx(70.0) and s["u0"].risk_level == "normal"
    assert s["u1"].score == pytest.approx(79.97, abs=0.01) and s["u1"].risk_level == "normal"
    assert s["u2"].score == pytest.approx(80.03, abs=0.01) and s["u2"].risk_level == "trusted"
    assert s["u3"].score == pytest.approx(90.0) and s["u3"].risk_level == "trusted"


def test_violation_decay(spark):
    v = spark.createDataFrame([("a", 3, AS_OF), ("b", 3, AS_OF - dt.timedelta(days=90, hours=5))],
                              "user_id string, severity int, created_at timestamp")
    out = {r.user_id: r.impact for r in U.violation_impact(v, AS_OF).collect()}
    assert out["a"] == pytest.approx(30.0)
    assert out["b"] == pytest.approx(11.04, abs=0.01)


def test_risk_level_chain(spark):
    df = spark.createDataFrame([(5.0, 3), (5.0, 4), (85.0, 0), (85.0, 1), (40.0, 5), (12.0, 5)], "s double, v int")
    got = [r.l for r in df.select(U.classify_risk(F.col("s"), F.col("v")).alias("l")).collect()]
    assert got == ["watch", "banned", "trusted", "normal", "watch", "restricted"]


def test_sanctions_replay(spark):
    t = AS_OF - dt.timedelta(days=10)
    rows = [("v1", "u1", "spam", 1, t), ("v2", "u1", "spam", 1, t + dt.timedelta(hours=1)),
            ("v3", "u1", "spam", 1, t + dt.timedelta(hours=2)),
            ("v4", "u2", "threat", 4, t),
            ("v5", "u3", "spam", 1, t)]
    v = spark.createDataFrame(rows, "id string, user_id string, violation_type string, severity int, created_at timestamp")
    out = {r.user_id: r for r in U.apply_sanctions(v).collect()}
    assert out["u1"].is_muted and out["u1"].is_banned is False and out["u1"].risk_level == "restricted"
    assert out["u1"].rate_limit_multiplier == 2.0
    assert out["u1"].muted_until.replace(tzinfo=dt.timezone.utc) == t + dt.timedelta(hours=26)
    assert out["u2"].is_banned and out["u2"].banned_until is None and out["u2"].risk_level == "banned"
    assert out["u3"].is_banned is False and out["u3"].is_muted is False and out["u2"].is_muted is False
    assert out["u3"].risk_level is None and out["u3"].rate_limit_multiplier == 1.0


def test_met_sla_and_empty_compliance(spark):
    d = AS_OF - dt.timedelta(hours=2)
    tasks = spark.createDataFrame([
        ("t1", "c", 3, d, True, False, d - dt.timedelta(hours=1), d),
        ("t2", "c", 3, d, False, False, d - dt.timedelta(hours=1), None),
        ("t3", "c", 3, AS_OF + dt.timedelta(hours=1), False, False, AS_OF - dt.timedelta(minutes=30), None)],
        "id string, content_id string, priority int, sla_deadline timestamp, is_completed boolean, "
        "is_escalated boolean, created_at timestamp, completed_at timestamp")
    verdicts = spark.createDataFrame([], "id string, task_id string, action_taken string, decision_time_seconds int, "
                                         "user_warning_issued boolean, user_muted boolean, user_banned boolean, "
                                         "moderator_id string, created_at timestamp")
    staged = M.stage_review_tasks(tasks, verdicts, U.ts_lit(AS_OF))
    met = {r.task_id: r.met_sla for r in staged.collect()}
    assert met == {"t1": True, "t2": False, "t3": None}
    perf = {r.metric_hour.hour: r.compliance_pct for r in M.sla_performance(staged).collect()}
    assert perf[23] == 100.0
