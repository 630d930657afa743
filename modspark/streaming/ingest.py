"""Ingestion of broker records into lasting tables of events and dead letters."""

from __future__ import annotations

from pyspark.sql import DataFrame

from modspark.sources import ingest as I
from modspark.streaming.common import read_batches, run_to_end, write_batch

TABLES = {"content": I.content_events_of, "chat": I.chat_events_of, "dead_letters": I.dead_letters_of}


def ingest(stream: DataFrame, root: str) -> dict[str, DataFrame]:
    """Append the stream's records to ``<root>/content``, ``<root>/chat`` and ``<root>/dead_letters``.

    Each record lands in exactly one of them. A micro-batch is written as a partition
    of its own, so one that is handled again after a failure replaces itself, and a run
    with the same ``root`` only takes records that came since. Returns the tables."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = I.route_records(batch).persist()
        for name, rows in TABLES.items():
            write_batch(rows(routed), f"{root}/{name}", batch_id)
        routed.unpersist()

    run_to_end(stream.writeStream.foreachBatch(handle), f"{root}/checkpoint")
    return {name: _table(stream, rows, read_batches(spark, f"{root}/{name}")) for name, rows in TABLES.items()}


def _table(stream: DataFrame, rows, written: DataFrame | None) -> DataFrame:
    """What was written, or an empty table with the same columns."""
    if written is not None:
        return written.drop("batch_id")
    return rows(I.route_records(stream.sparkSession.createDataFrame([], stream.schema)))
