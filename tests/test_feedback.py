"""The reputation feedback fold against a plain per-author loop.

The rows are made up for the test: one hot author with many posts that span
many Arrow batches, a few small authors, ties in time, and every routing path.
"""

import random

import pytest

from modspark.operators.feedback import FEEDBACK_SCHEMA, moderate_with_feedback

COLS = ["content_id", "user_id", "t_order", "age_days", "impact", "standing", "v30", "no_media",
        "is_bursting", "should_block", "triage_severity", "triage_confidence", "confidence",
        "combined_severity", "needs_review"]


def _rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    authors = ["hot"] * 400 + [f"u{i}" for i in range(12) for _ in range(rnd.randint(1, 25))]
    for n, user in enumerate(authors):
        rows.append((f"c{n:05d}", user, rnd.randint(0, 50), float(rnd.choice([0, 10, 400, 2000])),
                     rnd.choice([0.0, 5.0, 40.0, 90.0]), rnd.choice([50.0, 100.0, 0.0]), rnd.choice([0, 0, 1, 2, 5]),
                     rnd.random() < 0.7, rnd.random() < 0.2, rnd.random() < 0.15, rnd.randint(0, 4),
                     rnd.choice([0.0, 0.5, 0.95]), rnd.choice([0.3, 0.6, 0.9]), rnd.randint(0, 4),
                     rnd.random() < 0.1))
    return rows


def _expected(rows):
    out = {}
    by_user = {}
    for r in rows:
        by_user.setdefault(r[1], []).append(dict(zip(COLS, r)))
    for user, posts in by_user.items():
        posts.sort(key=lambda p: (p["t_order"], p["content_id"]))
        ok = bad = 0
        for i, p in enumerate(posts, start=1):
            rate = ok / (ok + bad) if ok + bad else 1.0
            score = 30 * rate + 0.2 * min(100.0, p["age_days"] / 3.65) + 0.3 * (100 - p["impact"]) \
                + 0.2 * p["standing"]
            v30 = p["v30"]
            level = ("trusted" if score >= 80 and v30 == 0 else "normal" if score >= 50 and v30 <= 1
                     else "watch" if score >= 30 or v30 <= 3 else "restricted" if score >= 10 else "banned")
            if level == "trusted" and p["no_media"] and not p["is_bursting"]:
                decision = "approved"
            elif p["should_block"]:
                decision = "rejected"
            else:
                risk = 0.3 * p["triage_confidence"] + 0.5 * (1 - p["confidence"]) + 0.2 * (1 - score / 100)
                sev = p["combined_severity"]
                decision = ("escalated" if p["needs_review"] or risk > 0.6
                            else "rejected" if sev == 4 or (sev == 3 and risk > 0.7)
                            else "quarantined" if sev == 2 else "approved")
            out[p["content_id"]] = (user, i, level, decision, ok, bad)
            ok += decision == "approved"
            bad += decision == "rejected"
    return out


@pytest.mark.parametrize("batch", [7, 10000])
def test_fold_matches_a_plain_loop(spark, batch):
    rows = _rows()
    schema = ("content_id string, user_id string, t_order long, age_days double, impact double, "
              "standing double, v30 int, no_media boolean, is_bursting boolean, should_block boolean, "
              "triage_severity int, triage_confidence double, confidence double, combined_severity int, "
              "needs_review boolean")
    df = spark.createDataFrame(rows, schema)
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        got = moderate_with_feedback(df).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert [f.name for f in FEEDBACK_SCHEMA.fields] == list(got[0].asDict())
    expected = _expected(rows)
    assert len(got) == len(rows) == len(expected)
    for r in got:
        assert (r.user_id, r.position, r.risk_level, r.decision, r.approved_before, r.rejected_before) \
            == expected[r.content_id]
    assert {r.decision for r in got} >= {"approved", "rejected", "escalated"}
