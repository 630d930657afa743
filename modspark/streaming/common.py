"""Shared stream plumbing: sources, idempotent batch sinks, run-to-end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from modspark.sources.schemas import SCHEMAS


# State is kept on disk with bounded memory, since it grows with the ids and windows within a watermark.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def file_stream(spark: SparkSession, base: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream ``<base>/<table>*.parquet``, whether these are files or folders of part files.

    ``max_files`` bounds the files of one micro-batch."""
    path = f"{base.rstrip('/')}/{table}*.parquet"
    r = spark.readStream.schema(SCHEMAS.get(table) or spark.read.parquet(path).schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` (replay-safe)."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def read_batches(spark: SparkSession, path: str, schema_of: DataFrame | None = None) -> DataFrame | None:
    """All rows written so far by :func:`write_batch`, or None when nothing was written."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def run_to_end(writer, checkpoint: str):
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    conf = SparkSession.active().conf
    before = {name: conf.get(name, None) for name in STATE_CONF}
    for name, value in STATE_CONF.items():
        conf.set(name, value)
    try:  # the query takes the settings over when it starts
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
    q.awaitTermination()
    return q
