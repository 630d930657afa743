"""Features of a user's chat history, against plain loops over the messages."""

import random

import pytest
from pyspark.sql import functions as F

from modspark.operators import chat as C


@pytest.fixture(scope="module")
def history(spark):
    """Made-up messages: one user floods, the other writes in spurts with long breaks."""
    draw = random.Random(5)
    times = {"flood": [1_000_000 + i // 25 + i % 25 / 32 for i in range(1600)]}
    at, times["spurts"] = 1_000_000.0, []
    for _ in range(300):
        at += draw.choice([0, 0.25, 0.25, 0.5, 2, 58, 400])
        times["spurts"].append(at)
    rows = [(f"{u}-{i:05}", u, "c", f"text {draw.randrange(150)}", t) for u, ts in times.items() for i, t in enumerate(ts)]
    frame = spark.createDataFrame(rows, "message_id string, user_id string, channel_id string, text string, sent_at double")
    return rows, frame.withColumn("ingest_ts", F.timestamp_seconds("sent_at"))


def _expected(rows):
    for user in ("flood", "spurts"):
        own = [r for r in rows if r[1] == user]
        velocity = 0.0
        for i, (message, _, _, text, t) in enumerate(own):
            before, gap = velocity, t - own[i - 1][4] if i else None
            if gap:
                velocity = 0.3 / gap + 0.7 * velocity
            span = t - own[max(0, i - 9)][4]
            yield message, {
                "velocity": velocity, "prev_velocity": before, "gap": gap, "minute_rank": sum(r[4] // 60 == t // 60 for r in own[:i + 1]),
                "windowed_repeat": text in {r[3] for r in own[max(0, i - 100):i]}, "service_repeat": text in {r[3] for r in own[:i]},
                "distinct_hashes": len({r[3] for r in own[:i + 1]}), "is_burst": i >= 4 and span > 0 and min(10, i + 1) / span > 2}


@pytest.mark.parametrize("profile,columns", [("service", ["service_repeat", "distinct_hashes", "is_burst"]),
                                             ("windowed", ["velocity", "prev_velocity", "gap", "minute_rank", "windowed_repeat"])])
def test_history_equals_a_loop_and_leaves_texts_behind(history, profile, columns):
    rows, frame = history
    found = C.features(frame, profile)
    assert "text" not in found.columns  # it would be shuffled with every feature
    found = {r.message_id: r for r in found.collect()}
    assert len(found) == len(rows)
    for message, wanted in _expected(rows):
        known = [c for c in columns if wanted[c] is not None]
        assert [c for c in columns if found[message][c] is not None] == known, message
        assert [found[message][c] for c in known] == pytest.approx([wanted[c] for c in known], rel=1e-9), message
