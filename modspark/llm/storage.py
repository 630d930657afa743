"""Working tables in the cluster's shared folder."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from modspark.session import scratch_dir

__all__ = ["scratch_dir", "stored", "stored_for_now"]

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str, options: dict[str, str] | None = None) -> DataFrame:
    """``df``, written once to a scratch folder (with the writer's ``options``) and read back.

    What Spark shuffled for it is removed as soon as the table is complete; otherwise
    the shuffles of all steps of a job would fill the executors' disks together."""
    return _written(df, scratch_dir(df.sparkSession, label), options)


@contextmanager
def stored_for_now(df: DataFrame, label: str, options: dict[str, str] | None = None) -> Iterator[DataFrame]:
    """Like ``stored``, but the table is removed at the end of the ``with`` block.

    Whatever is made from it has to be stored within the block."""
    spark = df.sparkSession
    path = scratch_dir(spark, label)
    try:
        yield _written(df, path, options)
    finally:
        jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jvm_path, True)


def _written(df: DataFrame, path: str, options: dict[str, str] | None) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.options(**(options or {})).parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
