"""Spark session settings the library relies on.

All timestamps are UTC, ANSI mode stays on, and adaptive query execution is
enabled so that skewed join keys (spam floods, hot channels) are split at run
time instead of landing in one task.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # A side is broadcast only when its measured size is below this bound;
    # everything else falls back to a shuffle join.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "modspark",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra_conf or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the SQL options that can change on a running session."""
    for k, v in RECOMMENDED_CONF.items():
        if k.startswith("spark.sql."):
            try:
                spark.conf.set(k, v)
            except Exception:
                pass


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for stream checkpoints and lineage cuts.

    Uses the cluster's ``spark.checkpoint.dir`` when set. Only a local-mode
    session without that setting gets a fresh folder of its own, so that a
    cluster job never writes state to one machine's disk.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stream jobs")
    path = tempfile.mkdtemp(prefix="modspark-ckpt-")
    sc.setCheckpointDir(path)  # the context keeps it; the setting itself can't change any more
    return path


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run's output."""
    root = checkpoint_root(spark)
    if "://" not in root:
        root = os.path.abspath(root)
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Jobs that read a derived table many times (self-joins on positions, halo
    unions, per-bucket offsets) call this on the shared input so that it is
    scanned and shuffled once instead of once per branch. The rows are cached
    while the checkpoint is written (otherwise writing the checkpoint would
    compute them a second time), then the cache is released: the files in
    ``spark.checkpoint.dir`` hold the data, a lost executor costs a re-read
    rather than a recomputation, and the rows keep their partitioning.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir``, removed when the session's JVM ends."""
    path = fresh_dir(spark, label)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    return path


def scratch_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a scratch folder and return it as read back.

    Later stages then start from these files: a lost executor costs a re-read
    of some files instead of the whole computation."""
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
