"""One timeline of everything that happened to each content item."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modspark.operators import sequence as S


def _event(rows: DataFrame, event: str, at: str, source: str = "id", actor: str | None = None, outcome: str | None = None) -> DataFrame:
    """The rows as events at the time in ``at``; rows without content or time are none."""
    value = lambda c: (F.col(c) if c else F.lit(None)).cast("string")
    return rows.where(F.col("content_id").isNotNull() & F.col(at).isNotNull()).select(
        "content_id", F.col(at).alias("happened_at"), F.lit(event).alias("event"), F.col(source).alias("source_id"),
        value(actor).alias("actor"), value(outcome).alias("outcome"))


def audit_trail(posts: DataFrame, results: DataFrame, violations: DataFrame, tasks: DataFrame, verdicts: DataFrame) -> DataFrame:
    """(content_id, position, happened_at, event, source_id, actor, outcome), positions from 1.

    Events of a content item are in order of time, then by name and source. A busy
    item's events are numbered in many tasks."""
    arrivals = posts.groupBy("content_id").agg(F.min("received_at").alias("received_at"))
    events = reduce(DataFrame.unionByName, [
        _event(arrivals, "received", "received_at", "content_id"),
        _event(results, "decided", "created_at", actor="moderator_id", outcome="decision"),
        _event(violations, "violation", "created_at", outcome="action_taken"),
        _event(tasks, "task_created", "created_at"),
        _event(tasks, "task_assigned", "assigned_at", actor="assigned_to"),
        _event(tasks, "task_completed", "completed_at"),
        _event(verdicts, "reviewed", "created_at", actor="moderator_id", outcome="decision"),
    ])
    placed = S.add_positions(events.withColumn("_at", F.unix_micros("happened_at")), "content_id", "_at", ("event", "source_id"), out="position")
    return placed.select("content_id", F.col("position").cast("int").alias("position"), "happened_at", "event", "source_id", "actor", "outcome")
