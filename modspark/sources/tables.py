"""Reading the moderation tables.

Every job takes the folder that holds the tables and reads
``<folder>/<table>.parquet``. Reads stay lazy so Catalyst can prune columns
and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modspark.sources.schemas import SCHEMAS

TABLES = tuple(SCHEMAS)


def ensure_utc(spark: SparkSession) -> None:
    """Calendar buckets (hours, days, months) are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Lazy Parquet scan of one table under ``base``.

    The moderation tables have a declared schema, so no file is opened to find it."""
    ensure_utc(spark)
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{base.rstrip('/')}/{name}.parquet")


# Tie-breaks that make the choice among copies with the same arrival time
# deterministic (such copies are normally identical).
POST_TIEBREAK = ("text_content", "user_id", "content_type", "image_url", "created_at")
CHAT_TIEBREAK = ("text", "user_id", "channel_id", "sent_at")


def _pruned(df: DataFrame, columns, key: str, order_col: str) -> DataFrame:
    """Keep only ``columns``, the key and the arrival time before deduplication.

    The deduplicating aggregate packs every column into one struct, which
    Catalyst cannot prune afterwards, so jobs name the columns they use.
    """
    return df if columns is None else df.select(*dict.fromkeys([key, order_col, *columns]))


def _among(tiebreak, columns) -> tuple:
    """The tie-breaks that can be seen in ``columns``; rows equal in all of those are interchangeable."""
    return tuple(c for c in tiebreak if columns is None or c in columns)


def first_copy(df: DataFrame, key: str, order_col: str, tiebreak=()) -> DataFrame:
    """One row per ``key``: the copy with the smallest ``order_col``.

    Written as an aggregate (``min_by``) rather than a window so Spark combines
    map-side: a key with many redeliveries never forces all its rows into one
    task before they are reduced.
    """
    others = [c for c in df.columns if c != key]
    order = F.struct(F.col(order_col), *[F.col(c) for c in tiebreak])
    return (df.groupBy(key)
              .agg(F.min_by(F.struct(*others), order).alias("_r"))
              .select(key, "_r.*"))


def content_events(spark: SparkSession, base: str, columns=None, among: DataFrame | None = None) -> DataFrame:
    """Posts, one row per ``content_id`` (the earliest received copy).

    ``columns`` limits the columns read (all when None), ``among`` the posts to
    those with a ``content_id`` in it, before copies are removed."""
    posts = _pruned(read_table(spark, base, "posts"), columns, "content_id", "received_at")
    if among is not None:
        posts = posts.join(among, "content_id", "left_semi")
    return first_copy(posts, "content_id", "received_at", _among(POST_TIEBREAK, columns))


# Chat columns the moderation jobs use.
CHAT_CORE = ("message_id", "user_id", "channel_id", "text", "sent_at", "ingest_ts")


def chat_messages(spark: SparkSession, base: str, columns=None) -> DataFrame:
    """Chat log, one row per ``message_id`` (the earliest ingested copy).

    ``columns`` limits the columns read (all when None)."""
    chat = _pruned(read_table(spark, base, "chat_log"), columns, "message_id", "ingest_ts")
    return first_copy(chat, "message_id", "ingest_ts", _among(CHAT_TIEBREAK, columns))
