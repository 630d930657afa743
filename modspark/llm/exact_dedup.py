"""Exact duplicates by progressive refinement.

Texts can only be equal if their lengths are, then if the hashes of their first
characters are. Each step works on the groups that the one before left with more
than one text; the full text is hashed only for what is still ambiguous at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modspark.llm.storage import stored

PREFIX_CHARS = 128


def normalised(text: str = "text") -> Column:
    """The text with every run of ASCII white space as one space; null is empty.

    The pattern leaves single spaces, by far the most runs, untouched."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r" [ \t-\r]+|[\t-\r][ \t-\r]*", " ")


def _shared(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows whose keys occur more than once. Keys are counted before any row moves."""
    groups = rows.groupBy(*keys).count().where("count > 1").drop("count")
    return rows.join(groups, list(keys), "left_semi")


def duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept) for every row of ``docs`` (doc_id, text).

    Of equal texts the one with the smallest ``doc_id`` stays. Null, empty and
    blank texts: null equals empty, blank equals a single space. Where an id
    itself is repeated with an equal text, all its rows count and all are marked
    as kept; tell such rows apart before the call. Other columns are ignored."""
    text = normalised()
    sizes = stored(docs.select("doc_id", F.octet_length(text).alias("size"),
                               F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("prefix")), "text-sizes")
    unsure = _shared(_shared(sizes, "size"), "size", "prefix").select("doc_id").distinct()
    # Only the small id side is hashed into memory; texts stream past it.
    hashed = stored(docs.join(unsure.hint("shuffle_hash"), "doc_id", "left_semi")
                        .select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest")), "text-digests")
    groups = (hashed.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                    .where("group_size > 1"))
    equal = hashed.join(groups, "digest").select("doc_id", "keep_id", "group_size")
    alone = sizes.select("doc_id").join(equal.select("doc_id").distinct(), "doc_id", "left_anti")
    return (equal.unionByName(alone.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")))
                 .withColumn("kept", F.col("doc_id") == F.col("keep_id")))
