"""Reputation feedback: each decision updates the reputation that routes the
author's next post.

The recurrence runs per author in time order. Everything that does not depend
on earlier decisions (triage, text scores, duplicate flags, account age,
decayed violations, standing) is computed first by Spark expressions; the
per-author fold only carries two counters and applies the routing policy.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from modspark import policy

FEEDBACK_SCHEMA = StructType([
    StructField("content_id", StringType()), StructField("user_id", StringType()),
    StructField("position", LongType()), StructField("risk_level", StringType()),
    StructField("reputation_score", DoubleType()), StructField("decision", StringType()),
    StructField("tier_processed", StringType()), StructField("severity", IntegerType()),
    StructField("combined_risk_score", DoubleType()),
    StructField("approved_before", LongType()), StructField("rejected_before", LongType()),
])


def _level(score: float, v30: int) -> str:
    if score >= 80 and v30 == 0:
        return "trusted"
    if score >= 50 and v30 <= 1:
        return "normal"
    if score >= 30 or v30 <= 3:
        return "watch"
    if score >= 10:
        return "restricted"
    return "banned"


def _step(r, approved: int, rejected: int) -> tuple:
    """Route one post from the author's counters so far."""
    total = approved + rejected
    rate = 1.0 if total == 0 else approved / total
    score = (0.3 * 100 * rate + 0.2 * min(100.0, r.age_days / 3.65)
             + 0.3 * (100 - r.impact) + 0.2 * r.standing)
    level = _level(score, int(r.v30))
    if level == "trusted" and r.no_media and not r.is_bursting:
        return level, score, "approved", "tier1_fast", 0, 0.0
    if r.should_block:
        return level, score, "rejected", "tier1_fast", int(r.triage_severity), float(r.triage_confidence)
    user_risk = 1.0 - score / 100.0
    risk = (policy.TRIAGE_WEIGHT * r.triage_confidence + policy.MODEL_WEIGHT * (1.0 - r.confidence)
            + policy.REPUTATION_WEIGHT * user_risk)
    sev = int(r.combined_severity)
    if r.needs_review or risk > policy.HUMAN_REVIEW_RISK:
        decision = "escalated"
    elif sev == 4 or (sev == 3 and risk > policy.HIGH_SEVERITY_REJECT_RISK):
        decision = "rejected"
    elif sev == 2:
        decision = "quarantined"
    else:
        decision = "approved"
    return level, score, decision, "tier2_ml", sev, risk


def _fold_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold a partition sorted by (user_id, t_order, content_id).

    The author's counters are carried across Arrow batches, so an author with
    millions of posts is streamed through in bounded memory.
    """
    user, approved, rejected, position = None, 0, 0, 0
    columns = [f.name for f in FEEDBACK_SCHEMA.fields]
    for pdf in batches:
        out = []
        for r in pdf.itertuples(index=False):
            if r.user_id != user:
                user, approved, rejected, position = r.user_id, 0, 0, 0
            position += 1
            level, score, decision, tier, sev, risk = _step(r, approved, rejected)
            out.append((r.content_id, r.user_id, position, level, score, decision, tier, sev, risk,
                        approved, rejected))
            if decision == "approved":
                approved += 1
            elif decision == "rejected":
                rejected += 1
        yield pd.DataFrame(out, columns=columns)


def moderate_with_feedback(features: DataFrame) -> DataFrame:
    """Fold each author's posts in time order (see module docstring).

    ``features`` holds one row per post with: content_id, user_id, t_order,
    age_days, impact, standing, v30, no_media, is_bursting, should_block,
    triage_severity, triage_confidence, confidence, combined_severity,
    needs_review.

    Authors are hash-partitioned and each partition is sorted by author and
    time; the fold then streams through it. The recurrence is sequential
    within an author, so one author's posts stay in one task, but no task
    ever holds a whole author in memory.
    """
    return (features.repartition("user_id")
                    .sortWithinPartitions("user_id", "t_order", "content_id")
                    .mapInPandas(_fold_sorted, FEEDBACK_SCHEMA))
