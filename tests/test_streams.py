"""Streams give the same result however their input is cut, and go on where they stopped."""

import os

import pytest
from pyspark.sql import functions as F
from modspark.sources.tables import  read_table
from modspark.streaming.common import file_stream
from modspark.streaming.ingest import ingest

DECISION = ["message_id", "decision", "severity", "user_message_count_5m", "is_repeat_message", "is_burst_detected"]


def rows(df, columns):
    return sorted(map(tuple, df.select(columns).collect()), key=repr)


def test_ingestion_appends_each_record_once(spark, sf001, tmp_path):
    records, source, root = read_table(spark, sf001, "inbound_records"), str(tmp_path / "in"), str(tmp_path / "root")
    run = lambda: ingest(file_stream(spark, source, "inbound_records"), root)
    keys = ["topic", "partition", "offset"]
    for part in range(2):
        records.where(F.col("offset") % 2 == part).write.parquet(f"{source}/inbound_records-{part}.parquet")
        tables = run()
        found = [r for t in tables.values() for r in map(tuple, t.select(keys).collect())]
        assert sorted(found) == sorted(map(tuple, records.where(F.col("offset") % 2 <= part).select(keys).collect()))
    again = run()
    assert {n: t.count() for n, t in again.items()} == {n: t.count() for n, t in tables.items()}
    assert os.path.isdir(f"{root}/content")
