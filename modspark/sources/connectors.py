"""Reading the same records and tables from a message broker or a database.

The functions build readers; what comes back has the columns of the tables that
the jobs read from files. A cluster needs the Kafka connector and the database's
JDBC driver on its class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modspark.sources.schemas import SCHEMAS


def kafka_options(servers: str, topics: list[str], start: str = "earliest", most_per_batch: int | None = None) -> dict[str, str]:
    """Options of a Kafka source; a restarted stream goes on from its checkpoint, not from ``start``."""
    options = {"kafka.bootstrap.servers": servers, "subscribe": ",".join(topics), "startingOffsets": start, "failOnDataLoss": "true"}
    return options | ({"maxOffsetsPerTrigger": str(most_per_batch)} if most_per_batch else {})


def records_of(kafka: DataFrame) -> DataFrame:
    """Kafka's binary records with the columns of ``inbound_records``."""
    text = {"key": F.col("key").cast("string"), "value": F.col("value").cast("string")}
    return kafka.withColumns(text).select("key", "value", "topic", "partition", "offset", "timestamp")


def broker_stream(spark: SparkSession, servers: str, topics: list[str], **options) -> DataFrame:
    """The raw records of some topics as a stream."""
    return records_of(spark.readStream.format("kafka").options(**kafka_options(servers, topics, **options)).load())


def jdbc_options(url: str, table: str, split_by: str | None = None, bounds: tuple[str, str] | None = None, parts: int = 1,
                 fetch: int = 10_000) -> dict[str, str]:
    """Options of a JDBC read; with ``split_by`` and ``bounds`` so many tasks read a range each.

    Rows outside the bounds are read too, by the first and the last task."""
    options = {"url": url, "dbtable": table, "fetchsize": str(fetch)}
    if split_by is None:
        return options
    if bounds is None or parts < 2:
        raise ValueError("a split read needs bounds and at least two parts")
    return options | {"partitionColumn": split_by, "lowerBound": bounds[0], "upperBound": bounds[1], "numPartitions": str(parts)}


def database_table(spark: SparkSession, url: str, name: str, **options) -> DataFrame:
    """One of the moderation tables from a database, with its declared columns and types."""
    return typed(spark.read.format("jdbc").options(**jdbc_options(url, name, **options)).load(), name)


def typed(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with the columns and types that the table ``name`` has."""
    wanted = rows.sparkSession.createDataFrame([], SCHEMAS[name]).schema
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in wanted])
