"""From raw documents to packed training sequences.

Five stages, each over all documents that the one before kept: drop toxic
documents, drop those without a letter or in an undetermined language, keep one
of each group of equal texts, keep one of each group of similar texts, and pack
what is left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from modspark.llm import exact_dedup, jaccard_join, language_id, toxicity
from modspark.llm.jobs import pack_rows
from modspark.llm.storage import stored
from modspark.sources.tables import read_table

MAX_TOXICITY = 0.3


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is in ``ids``, with all their columns."""
    return docs.join(ids.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity limit; texts without words stay."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, read_table(spark, sf_dir, "labels")), MAX_TOXICITY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a letter, except those most like documents labelled ``und``.

    Without any value in ``lang``, all documents with a letter stay."""
    return language_id.drop_unknown(docs, language_id.fit(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group that is equal up to white space."""
    return _only(docs, exact_dedup.duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of similar ones."""
    return _only(docs, jaccard_join.similar_documents(docs).where("doc_id = component_id"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in training sequences."""
    return pack_rows(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``; each is stored before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
