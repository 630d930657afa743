"""Per-user window statistics against a pandas aggregation of the per-message
signals, repeat flags and velocities (each checked on its own elsewhere)."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from modspark.plans import chat as CJ
from modspark.sources.tables import chat_messages


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_user_window_stats_match_pandas(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    msgs = chat_messages(spark, base).select("message_id", "user_id", "channel_id", "sent_at")
    per = (msgs.join(CJ.chat_message_signals(spark, base), "message_id")
               .join(CJ.chat_repeat_flags(spark, base).select("message_id", "service_repeat"), "message_id")
               .join(CJ.message_velocity(spark, base).select("message_id", "velocity"), "message_id")
               .toPandas())
    t_us = np.round(per["sent_at"] * 1e6).astype("int64")
    per["w"] = t_us // 300_000_000
    per["slot"] = t_us // 5_000_000
    per["viol"] = (per["spam_score"] > 0.8) | (per["toxicity_score"] > 0.85) | per["has_blocked_phrase"]
    g = per.groupby(["user_id", "w"])
    want = g.agg(messages=("message_id", "size"), violations=("viol", "sum"),
                 channels=("channel_id", "nunique"), repeats=("service_repeat", "sum"),
                 peak_velocity=("velocity", "max")).reset_index()
    slots = per.groupby(["user_id", "w", "slot"]).size().groupby(level=[0, 1]).max().rename("peak").reset_index()
    want = want.merge(slots, on=["user_id", "w"])
    got = (CJ.user_window_stats(spark, base)
             .withColumn("w", (F.unix_micros("window_start") / F.lit(300_000_000)).cast("long"))
             .toPandas())
    assert len(got) == len(want)
    m = got.merge(want, on=["user_id", "w"], suffixes=("", "_want"))
    assert len(m) == len(want)
    for c in ["messages", "violations", "channels", "repeats"]:
        assert (m[c] == m[f"{c}_want"]).all(), c
    assert np.allclose(m["rate"], m["messages_want"] / 300.0)
    assert np.allclose(m["peak_velocity"], m["peak_velocity_want"], rtol=1e-9, atol=1e-12)
    assert (m["over_limit"] == (m["peak"] > 50)).all()
