"""Bounded training samples and fixed splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def per_class(rows: DataFrame, label: str, limit: int) -> DataFrame:
    """About ``limit`` rows of each value of ``label`` at most, chosen by a hash of ``doc_id``.

    Classes are counted first; each then keeps the share of its rows that gives
    the limit, so no class is gathered or sorted anywhere."""
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect() if r[label] is not None}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, limit / n))).otherwise(share)
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
