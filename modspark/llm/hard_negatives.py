"""Hard negatives: rows of another class that score just below an anchor's positives.

Scores are inner products of integer vectors. A vector is cut into segments, and
each segment is summarised by its mean and its deviation. The inner product of two
segments lies within the product of their deviations of the product of their means,
which bounds the whole score from a few numbers. Rows that the bounds of coarse
segments can't rule out are bounded by finer ones, and only the rest is multiplied
in full.

Anchors and rows are dealt into blocks; every block of anchors meets every block of
rows in a task of its own, which returns only its best rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modspark.llm.storage import stored

ANCHOR_BLOCK, ROW_BLOCK = 4096, 16384
TOGETHER = 64  # anchors that share the choice of rows to look at more closely
SEGMENTS = (4, 16)  # of a vector, coarse before fine
EXACT = 2.0**53  # integers up to here are exact in double precision


@dataclass(frozen=True)
class Summary:
    """Means and deviations of the segments of some vectors, scaled so that products add up."""

    means: np.ndarray
    deviations: np.ndarray

    @staticmethod
    def of(vectors: np.ndarray, segments: int) -> Summary:
        edges = np.unique(np.linspace(0, vectors.shape[1], segments + 1).astype(int))
        sizes = np.diff(edges)
        means = np.add.reduceat(vectors, edges[:-1], 1) / sizes
        spread = np.add.reduceat((vectors - np.repeat(means, sizes, 1)) ** 2, edges[:-1], 1)
        return Summary(means * sizes**0.5, spread**0.5)

    def bounds(self, other: Summary, rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest score of these vectors with ``rows`` of the other ones."""
        middle = self.means @ other.means[rows].T
        around = self.deviations @ other.deviations[rows].T
        around += 1e-9 * (np.abs(middle) + around) + 1e-6  # rounding
        return middle - around, middle + around


def _kth(values: np.ndarray, k: int) -> np.ndarray:
    """The k-th largest value of each row, or minus infinity if there are fewer."""
    if values.shape[1] < k:
        return np.full(len(values), -np.inf)
    return np.partition(values, values.shape[1] - k, 1)[:, values.shape[1] - k]


def best(anchors: np.ndarray, rows: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(anchor, range, rows, scores) with at least the ``k`` best rows whose score lies in a range of the anchor.

    Range ``r`` of anchor ``a`` goes from ``low[a, r]`` to ``high[a, r]``; it may be empty.
    ``allowed`` says which rows (columns) an anchor may take. Rows that tie with the
    last of them are returned too. A score is computed once for all ranges."""
    levels = [(Summary.of(anchors, s), Summary.of(rows, s)) for s in SEGMENTS if s < anchors.shape[1]]
    exact = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * anchors.shape[1] < EXACT
    some_range = low <= high
    lowest, highest = np.where(some_range, low, np.inf).min(1), np.where(some_range, high, -np.inf).max(1)
    inner_low, inner_high = np.where(some_range, low, -np.inf).max(1), np.where(some_range, high, np.inf).min(1)  # in all ranges
    for at in range(0, len(anchors), TOGETHER):
        some = slice(at, at + TOGETHER)
        left = np.flatnonzero(allowed[some].any(0))
        floor = lowest[some].astype(float)
        for a, r in levels:
            least, most = Summary(a.means[some], a.deviations[some]).bounds(r, left)
            ok = allowed[some][:, left]
            # Rows that are surely in range set a mark that the others must be able to reach.
            sure = ok & (least >= inner_low[some][:, None]) & (most <= inner_high[some][:, None])
            floor = np.maximum(floor, _kth(np.where(sure, least, -np.inf), k))
            left = left[(ok & (most >= floor[:, None]) & (least <= highest[some][:, None])).any(0)]
        scores = anchors[some] @ rows[left].T if exact else anchors[some].astype(np.int64) @ rows[left].astype(np.int64).T
        ok = allowed[some][:, left]
        sure = ok & (scores >= inner_low[some][:, None]) & (scores <= inner_high[some][:, None])
        floor = np.maximum(floor, _kth(np.where(sure, scores, -np.inf), k))
        fits = ok & (scores >= floor[:, None]) & (scores <= highest[some][:, None])
        for i in range(len(scores)):
            own = np.flatnonzero(fits[i])
            for r in np.flatnonzero(some_range[at + i]):
                within = own[(scores[i, own] >= low[at + i, r]) & (scores[i, own] <= high[at + i, r])]
                within = within[scores[i, within] >= _kth(scores[i, within][None].astype(float), k)[0]]
                if len(within):
                    yield at + i, r, left[within], scores[i, within]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def _blocks(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Rows and anchors, dealt so that each anchor meets each row of its length once.

    Adds ``length``, the blocks ``i`` and ``j`` and whether a row came as an anchor."""
    size = lambda t, n, name: t.groupBy(F.size("vector").alias("length")).agg(F.ceil(F.count("*") / n).alias(name))
    blocks = size(rows, ROW_BLOCK, "row_blocks").join(size(anchors, ANCHOR_BLOCK, "anchor_blocks"), "length")
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    dealt = lambda t: t.withColumn("length", F.size("vector")).join(blocks, "length")
    return (dealt(anchors).withColumns({"i": own("anchor_blocks"), "j": every("row_blocks"), "anchor": F.lit(True)})
            .unionByName(dealt(rows).withColumns({"i": every("anchor_blocks"), "j": own("row_blocks"), "anchor": F.lit(False)}), allowMissingColumns=True)
            .drop("row_blocks", "anchor_blocks"))


def _search(dealt: DataFrame, find: Callable[[pa.Table, pa.Table], Iterator[tuple]], schema: str) -> DataFrame:
    """``find(anchors, rows)`` for each pair of blocks; it yields rows of ``schema``."""
    names = [c.split()[0] for c in schema.split(", ")]

    def search(table: pa.Table) -> pa.Table:
        side = table.column("anchor")
        found = list(find(table.filter(side), table.filter(pa.compute.invert(side))))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * len(names)
        return pa.table({n: pa.array(c.astype(np.int64)) for n, c in zip(names, columns, strict=True)})

    # A pair of blocks is small but takes long, so the number of tasks doesn't follow the bytes.
    spark = dealt.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    return dealt.repartition(tasks, "length", "i", "j").groupBy("length", "i", "j").applyInArrow(search, schema)


def _first(rows: DataFrame, k: int, *keys: str) -> DataFrame:
    """The ``k`` rows of best score for each of ``keys``, numbered from 1; ties go to the smaller id."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def integer_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part: every number times ``scale``, rounded down.

    Rows without id or label, and those whose vector is null, empty or holds a null
    or non-finite number, take no part. Of rows with the same id the smallest stays."""
    values = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("v", lambda x: F.floor(x * scale))
    return (table.where("vec_id is not null and label is not null").select("vec_id", "label", values.alias("v"))
                 .where((F.size("v") > 0) & sound).select("vec_id", F.struct("label", whole.alias("vector")).alias("r"))
                 .groupBy("vec_id").agg(F.min("r").alias("r")).select("vec_id", "r.*"))


def hard_negatives(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from ``table`` (vec_id, label, embedding).

    Anchors are the rows where ``is_anchor``, a condition on ``vec_id``, holds. An anchor's positives are its
    ``positives`` best other rows with its label. For each of them the ``negatives``
    best rows of other labels are returned whose score lies from ``low`` to ``high``
    per cent of the positive's. Of equal scores the smaller id comes first; vectors
    of different lengths don't meet. Numbers must stay below 2^27 after scaling.
    Other columns are ignored."""
    rows = integer_vectors(table)
    labels = rows.select("label").distinct()
    rows = stored(rows.join(labels.select("label", F.xxhash64("label").alias("class")), "label").select("vec_id", "class", "vector"), "integer-vectors")
    anchors = rows.where(is_anchor)

    def same_class(a: pa.Table, r: pa.Table):
        ids, others = a.column("vec_id").to_numpy(), r.column("vec_id").to_numpy()
        allowed = (a.column("class").to_numpy()[:, None] == r.column("class").to_numpy()) & (ids[:, None] != others)
        free = np.full((len(ids), 1), np.inf)
        for i, _, which, scores in best(_matrix(a.column("vector")), _matrix(r.column("vector")), allowed, -free, free, positives):
            yield np.full(len(which), ids[i]), others[which], scores

    near = _search(_blocks(rows, anchors), same_class, "anchor_id long, vec_id long, score long")
    near = stored(_first(near, positives, "anchor_id").select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    def other_class(a: pa.Table, r: pa.Table):
        others = r.column("vec_id").to_numpy()
        allowed = a.column("class").to_numpy()[:, None] != r.column("class").to_numpy()
        of = a.column("positives").to_pylist()
        ids, target = np.zeros((len(of), positives), np.int64), np.zeros((len(of), positives), np.int64)
        there = np.zeros((len(of), positives), bool)
        for i, own in enumerate(of):
            ids[i, :len(own)], target[i, :len(own)], there[i, :len(own)] = [p["positive_id"] for p in own], [p["positive_score"] for p in own], True
        # Exact bounds of 100 * score between low and high per cent; a negative target allows none unless they meet.
        least, most = np.where(there, -((-low * target) // 100), 1), np.where(there, (high * target) // 100, 0)
        for i, p, which, scores in best(_matrix(a.column("vector")), _matrix(r.column("vector")), allowed, least, most, negatives):
            yield (np.full(len(which), a.column("vec_id")[i].as_py()), np.full(len(which), ids[i, p]),
                   np.full(len(which), target[i, p]), others[which], scores)

    # An anchor goes with all its positives, so that it meets the other rows once.
    of = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    wanted = anchors.join(of, "vec_id")
    found = _search(_blocks(rows, wanted), other_class, "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    return _first(found, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
