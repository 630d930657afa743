"""Hand-derived expectations for tier-1 triage, tier-2 scores and decisions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from modspark.operators import decisions as D
from modspark.operators import scoring as S
from modspark.operators import triage as T

T0 = dt.datetime(2026, 2, 10, 12, 0, 0)


def _content(spark, texts, user="u-unknown", image=None):
    rows = [(f"c{i:03d}", user, "forum_post", t, image, [], T0 + dt.timedelta(seconds=i),
             T0 + dt.timedelta(seconds=i)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "content_id string, user_id string, content_type string, text_content string, "
                                       "image_url string, media_urls array<string>, created_at timestamp, "
                                       "received_at timestamp")


TRIAGE_CASES = [
    ("gg everyone", [], 0, 0.0, False),
    ("this is a bomb threat", ["threat"], 4, 0.99, True),
    ("see https://www.spam-domain.net/x", ["spam"], 3, 0.95, True),
    ("see https://a.spam-domain.net/x", [], 0, 0.0, False),
    ("BUY NOW!!!", [], 0, 0.0, False),
    ("limited time offer", ["spam"], 2, 0.8, False),
    ("limited time offer", ["spam", "spam"], 2, 0.85, False),
    ("damn", ["profanity"], 1, 0.9, False),
    ("damn, limited time offer", ["spam", "profanity"], 2, 0.9, True),
]


def test_triage_goldens(spark):
    df = _content(spark, [c[0] for c in TRIAGE_CASES])
    out = {r.content_id: r for r in T.triage(T.flag_duplicates(df)).collect()}
    for i, (_, violations, severity, confidence, block) in enumerate(TRIAGE_CASES):
        r = out[f"c{i:03d}"]
        assert r.triage_violations == violations
        assert r.triage_severity == severity
        assert r.triage_confidence == pytest.approx(confidence)
        assert r.should_block == block


def test_profanity_needs_whole_words(spark):
    df = _content(spark, ["class assess", "what an ass", "ÄSS", "fuck_", "ünass"])
    got = [r.has_profanity for r in T.flag_critical_and_profanity(df).orderBy("content_id").collect()]
    assert got == [False, True, False, False, False]


def test_blocked_domains_exact_host(spark):
    texts = ["x https://www.spam-domain.net/a", "https://spam-domain.net:8443/a", "HTTPS://spam-domain.net",
             "http://spam-domain.net.example.org", "http://WWW.spam-domain.net", None,
             "two http://malware-site.com and https://ok.org/x"]
    df = T.flag_blocked_domains(_content(spark, texts)).orderBy("content_id").collect()
    assert [r.is_blocked for r in df] == [True, False, False, False, False, False, True]
    assert df[5].hosts == []
    assert df[6].hosts == ["malware-site.com", "ok.org"]


def test_text_scores(spark):
    df = S.score_text(_content(spark, ["hate stupid idiot", "", "skill", "I love it but it is bad and sad"]))
    r = {x.content_id: x for x in df.collect()}
    assert r["c000"].toxicity == pytest.approx(0.6)
    assert r["c001"].confidence == 0.0 and r["c001"].toxicity == 0.0
    assert r["c002"].violence == pytest.approx(0.25)  # "skill" contains "kill"
    assert r["c003"].sentiment == pytest.approx(-1 / 3)


DECISION_CASES = [
    ("gg everyone", 0.3445, 0, "approved"),
    ("limited time offer", 0.581, 2, "quarantined"),
    ("damn", 0.618, 1, "escalated"),
    ("hate stupid idiot", 0.3415, 0, "escalated"),
    ("hate stupid idiot moron", 0.3385, 2, "quarantined"),
    ("kill hurt attack", 0.342, 3, "approved"),
    (None, 0.6, 0, "escalated"),
    (None, 0.855, 1, "escalated"),
]


def test_content_decisions_for_unknown_user(spark):
    df = _content(spark, [c[0] for c in DECISION_CASES])
    profiles = spark.createDataFrame([], "user_id string, risk_level string, user_risk double, "
                                         "requires_review boolean, fast_track boolean, is_bursting boolean")
    out = {r.content_id: r for r in D.moderate_content(df, profiles).collect()}
    for i, (_, risk, severity, decision) in enumerate(DECISION_CASES):
        r = out[f"c{i:03d}"]
        assert r.combined_risk_score == pytest.approx(risk, abs=1e-9), i
        assert r.severity == severity, i
        assert r.decision == decision, i
        assert r.routing_path[0] == "risk_assessment:normal"
    tasks = {r.content_id: r.priority for r in D.review_tasks_of(D.moderate_content(df, profiles)).collect()}
    assert tasks == {"c002": 2, "c003": 1, "c006": 1, "c007": 2}


def test_fast_approval_skips_triage(spark):
    df = _content(spark, ["this is a bomb threat"], user="trusted-user")
    profiles = spark.createDataFrame([("trusted-user", "trusted", 0.1, False, True, False)],
                                     "user_id string, risk_level string, user_risk double, "
                                     "requires_review boolean, fast_track boolean, is_bursting boolean")
    r = D.moderate_content(df, profiles).first()
    assert (r.decision, r.tier_processed, r.severity, r.combined_risk_score) == ("approved", "tier1_fast", 0, 0.0)
    assert r.routing_path == ["risk_assessment:trusted", "fast_approve"]


def test_score_thresholds_in_doubles(spark):
    df = spark.createDataFrame([("r1", 0.6, 0.0, 0.0, 0.0, 0.0, 0.0, 0.9), ("r2", 0.7, 0.8, 0.6, 0.65, 0.7, 0.75, None)],
                               "moderation_result_id string, toxicity double, spam_probability double, "
                               "hate_speech double, harassment double, violence double, adult_content double, "
                               "confidence double")
    out = {r.moderation_result_id: r for r in S.detect_violations(df, with_image=False).collect()}
    assert out["r1"].needs_review  # |0.6 - 0.7| < 0.1 in doubles
    assert out["r1"].model_violations == []
    assert out["r2"].model_violations == ["adult_content", "harassment", "hate_speech", "spam", "violence"]
    assert out["r2"].model_severity == 3
