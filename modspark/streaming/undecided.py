"""Watches the chat and decision streams for messages that stay without a decision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modspark.session import materialize
from modspark.streaming.common import read_batches, run_to_end, write_batch

SECOND = 1_000_000  # times are in microseconds


def _compact(rows: DataFrame) -> DataFrame:
    """One row for each decision, and for each message id and period of the memory's length."""
    return rows.groupBy("message_id", "decision", "period").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def _events(rows: DataFrame, at: str, channel: Column, decision: bool, period: Column) -> DataFrame:
    rows = rows.select("message_id", channel.cast("string").alias("channel_id"), F.unix_micros(at).alias("at")).where("message_id is not null and at is not null")
    first = F.struct("at", F.isnull("channel_id").alias("nowhere"), "channel_id")
    return rows.select("message_id", F.lit(decision).alias("decision"), period.alias("period"), first.alias("first"), F.col("at").alias("last"))


def _clocks(known: DataFrame | None) -> tuple[int | None, int | None]:
    """How far the messages and the decisions have come."""
    if known is None:
        return None, None
    return tuple(known.agg(F.max(F.when(~F.col("decision"), F.col("last"))), F.max(F.when(F.col("decision"), F.col("last")))).first())


def _undecided(known: DataFrame, wait: int, memory: int) -> DataFrame:
    """(message_id, at, channel_id) of the arrivals in ``known`` without a decision in time.

    Two rows of an id in one period are never further apart than the memory, so only a
    period's first row can be an arrival, and it is one unless the period before ended
    too shortly before it."""
    rows = known.where(~F.col("decision"))
    before = rows.select("message_id", (F.col("period") + memory).alias("period"), F.col("last").alias("before"))
    arrivals = (rows.join(before, ["message_id", "period"], "left").where(F.col("before").isNull() | (F.col("before") < F.col("first.at") - memory))
                    .select("message_id", "first.at", "first.channel_id"))
    decided = known.where("decision").select(F.col("message_id").alias("id"), F.col("last").alias("decided_at"))
    in_time = F.col("decided_at").between(F.col("at") - memory, F.col("at") + wait)
    return arrivals.join(decided, (F.col("message_id") == F.col("id")) & in_time, "left_anti")


def undecided_chat(messages: DataFrame, decisions: DataFrame, sink: str, checkpoint: str, wait_s: int = 60, memory_s: int = 86_400) -> DataFrame:
    """(message_id, arrived_at, channel_id) of every message without a decision ``wait_s`` after it arrived.

    ``messages`` (message_id, channel_id, ingest_ts) and ``decisions`` (message_id,
    created_at) are streams in order of these times. A copy that comes within
    ``memory_s`` of another is no new arrival, and a decision counts from that long before
    its message. Rows without an id or time are ignored.

    A report is written to ``sink`` once both streams have passed the end of its wait, so
    neither their cut into batches nor one running ahead matters. What the
    decision stream hasn't reached yet is part of the result, but judged again when the
    stream goes on. Each micro-batch writes what may still matter as its own partition
    of ``<sink>-waiting`` and reads only that of the one before."""
    spark, wait, memory = messages.sparkSession, wait_s * SECOND, memory_s * SECOND
    waiting, at = f"{sink}-waiting", F.col("at")
    events = _events(messages, "ingest_ts", F.col("channel_id"), False, at - F.pmod(at, F.lit(memory))).unionByName(
        _events(decisions, "created_at", F.lit(None), True, at))

    def due(clock: int | None) -> Column:
        return F.lit(False) if clock is None else at + wait <= clock

    def final(clocks: tuple[int | None, int | None]) -> Column:
        message, decision = clocks
        return due(message) & due(None if decision is None else decision - 1)  # more decisions of the newest instant may follow

    def handle(batch: DataFrame, batch_id: int) -> None:
        old = read_batches(batch.sparkSession, waiting)
        if old is not None:
            old = old.where(F.col("batch_id") == batch_id - 1).drop("batch_id")
        known = materialize(_compact(batch if old is None else batch.unionByName(old)))
        clocks = _clocks(known)
        write_batch(_undecided(known, wait, memory).where(final(clocks) & ~final(_clocks(old))), sink, batch_id)
        if None not in clocks:
            known = known.where(F.col("last") >= min(clocks) - wait - memory)
        write_batch(known, waiting, batch_id)

    run_to_end(events.writeStream.foreachBatch(handle), checkpoint)
    known, reports = read_batches(spark, waiting), read_batches(spark, sink)
    if known is None:
        found = spark.createDataFrame([], "message_id string, at long, channel_id string")
    else:
        known = known.where(F.col("batch_id") == known.agg(F.max("batch_id")).first()[0]).drop("batch_id")
        clocks = _clocks(known)
        found = _undecided(known, wait, memory).where(due(clocks[0]) & ~final(clocks))
    if reports is not None:
        found = found.unionByName(reports.drop("batch_id"))
    return found.select("message_id", F.timestamp_micros("at").alias("arrived_at"), "channel_id")
