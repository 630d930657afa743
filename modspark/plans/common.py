"""Shared inputs of the jobs: evaluation instant and derived tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modspark.operators import reputation as U
from modspark.session import fresh_dir, materialize
from modspark.sources.sinks import write_snapshot
from modspark.sources.tables import content_events, read_table

# Default evaluation instant of the report jobs (UTC). Every job takes an
# ``as_of`` argument to evaluate another instant.
AS_OF = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=dt.timezone.utc)


def latest(df: DataFrame, col: str) -> dt.datetime | None:
    """The largest value of a timestamp column (one scalar aggregate)."""
    return df.agg(F.max(col)).first()[0]


def counters(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return U.activity_counters(content_events(spark, base, ["user_id", "created_at"]), read_table(spark, base, "mod_results"),
                               read_table(spark, base, "violations_log"), as_of)


def scores(spark: SparkSession, base: str, as_of=AS_OF, counts: DataFrame | None = None) -> DataFrame:
    counts = counts if counts is not None else counters(spark, base, as_of)
    impact = U.violation_impact(read_table(spark, base, "violations_log"), as_of)
    return U.reputation_scores(read_table(spark, base, "accounts"),
                               read_table(spark, base, "reputations"), counts, impact, as_of)


def profiles(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Routing profile per account, materialized: the counters feed both the
    scores and the profile, and content jobs join the result more than once."""
    counts = materialize(counters(spark, base, as_of))
    return materialize(U.risk_profiles(scores(spark, base, as_of, counts), counts,
                                       read_table(spark, base, "accounts")))


def stored(df: DataFrame, label: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new table under the checkpoint folder and return the
    table as read back, with the columns and types of ``df``."""
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    write_snapshot(df, path, partition_by)
    back = spark.read.parquet(path)
    return back.select(*[F.col(c).cast(df.schema[c].dataType).alias(c) for c in df.columns])


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Combine one-row frames into one row (an equi-join on a constant key)."""
    out = frames[0].withColumn("_one", F.lit(1))
    for f in frames[1:]:
        out = out.join(f.withColumn("_one", F.lit(1)), "_one")
    return out.drop("_one")
