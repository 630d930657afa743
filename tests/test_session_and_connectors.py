"""A session without any preparation, and readers for brokers and databases."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from modspark.sources import connectors
from modspark.sources.schemas import SCHEMAS
from modspark.sources.tables import read_table

JOB = """
import sys
from modspark.session import build_session
from modspark.plans import content
spark = build_session(master="local[2]", shuffle_partitions=4)
assert content.moderate_content_batch(spark, sys.argv[1]).count() > 0
"""


def test_a_fresh_session_needs_no_settings(data_root, tmp_path):
    env = {k: v for k, v in os.environ.items() if not k.startswith("SPARK")} | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)}
    done = subprocess.run([sys.executable, "-c", JOB, os.path.join(data_root, "sf0.001")], env=env, cwd=tmp_path, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-3000:]


@pytest.mark.parametrize("name", SCHEMAS)
def test_declared_schemas_are_those_of_the_files(spark, sf001, name):
    found = spark.read.parquet(f"{sf001}/{name}.parquet").schema
    assert read_table(spark, sf001, name).schema.simpleString() == found.simpleString()


def test_broker_records_have_the_columns_of_the_table(spark):
    assert connectors.kafka_options("a:1,b:2", ["x", "y"], most_per_batch=5) == {
        "kafka.bootstrap.servers": "a:1,b:2", "subscribe": "x,y", "startingOffsets": "earliest", "failOnDataLoss": "true", "maxOffsetsPerTrigger": "5"}
    raw = spark.createDataFrame([(bytearray(b"k"), bytearray("{é}".encode()), "x", 0, 7, 0)], "key binary, value binary, topic string, partition int, offset long, timestampType int")
    records = connectors.records_of(raw.withColumn("timestamp", F.lit("2026-01-01").cast("timestamp")))
    assert records.columns == spark.createDataFrame([], SCHEMAS["inbound_records"]).columns
    assert records.first()[:4] == ("k", "{é}", "x", 0)


def test_database_reads(spark):
    url = "jdbc:postgresql://db/x"
    assert connectors.jdbc_options(url, "posts") == {"url": url, "dbtable": "posts", "fetchsize": "10000"}
    split = connectors.jdbc_options(url, "posts", "created_at", ("2026-01-01", "2026-02-01"), 8)
    assert split["partitionColumn"] == "created_at" and split["numPartitions"] == "8"
    with pytest.raises(ValueError):
        connectors.jdbc_options(url, "posts", "created_at")
    rows = connectors.typed(spark.sql("SELECT 1.5 AS sentiment, 'x' AS id, * FROM (SELECT '0.1' AS toxicity, '0' AS spam_probability, 0 AS hate_speech, 0 AS harassment, "
                                      "0 AS violence, 0 AS adult_content, 1 AS confidence, 'r' AS moderation_result_id, '2026-01-01' AS created_at)"), "model_scores")
    assert rows.schema.simpleString() == spark.createDataFrame([], SCHEMAS["model_scores"]).schema.simpleString() and rows.count() == 1
