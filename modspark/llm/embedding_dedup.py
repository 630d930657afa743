"""Near-duplicate embeddings through an inverted multi-index.

The two halves of a vector are quantised by codebooks of their own; the pairs of
codewords form a grid of cells, far finer than one codebook of that size gives.
Each vector lies in its nearest cell and looks for neighbours in the cells
nearest to it, taken in the order of the summed distances of both halves. How
many cells that takes for the wanted recall is measured on vectors moved exactly
as far as the similarity threshold allows. Every pair found is verified.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modspark.llm.components import connected_components
from modspark.llm.storage import stored

BLOCK = 2048  # vectors of each side that one task compares at once
SAMPLE = 20_000


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of both halves and how many cells a query visits."""

    left: np.ndarray
    right: np.ndarray
    visits: int

    def nearest(self, vectors: np.ndarray, visits: int) -> np.ndarray:
        """The ``visits`` nearest cells of every vector as left * codewords + right, nearest first.

        A cell whose codewords are the a-th and b-th nearest comes after the a * b
        cells that are no farther in either half, which leaves few to compare."""
        half = self.left.shape[1]
        orders, distances = [], []
        for part, book in ((vectors[:, :half], self.left), (vectors[:, half:], self.right)):
            d = (book * book).sum(1) - 2 * part @ book.T
            order = np.argsort(d, 1)
            orders.append(order)
            distances.append(np.take_along_axis(d, order, 1))
        size = len(self.left)
        a, b = np.divmod(np.arange(size * size), size)
        near = (a + 1) * (b + 1) <= visits
        a, b = a[near], b[near]
        cells = orders[0][:, a] * size + orders[1][:, b]
        rank = np.argsort(distances[0][:, a] + distances[1][:, b], 1, kind="stable")[:, :visits]
        return np.take_along_axis(cells, rank, 1)


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """k-means; a codeword that loses all its points stays where it is."""
    book = points[rng.choice(len(points), size, replace=False)]
    for _ in range(rounds):
        own = ((book * book).sum(1) - 2 * points @ book.T).argmin(1)
        sums = np.zeros_like(book)
        np.add.at(sums, own, points)
        n = np.bincount(own, minlength=size)[:, None]
        book = np.where(n > 0, sums / np.maximum(n, 1), book)
    return book


def fit(sample: np.ndarray, rows: int, similarity: float, recall: float) -> MultiIndex:
    """An index for about ``rows`` unit vectors like those of ``sample``."""
    rng = np.random.default_rng(7)
    half = sample.shape[1] // 2
    size = int(np.clip((rows / 64) ** 0.5, 1, min(256, len(sample))))
    index = MultiIndex(_codebook(sample[:, :half], size, rng), _codebook(sample[:, half:], size, rng), 1)
    # Neighbours at the threshold, in random directions.
    at = sample[rng.integers(0, len(sample), 2000)]
    off = rng.normal(size=at.shape)
    off -= (off * at).sum(1, keepdims=True) * at
    off /= np.maximum(np.linalg.norm(off, axis=1, keepdims=True), 1e-12)
    moved = similarity * at + (1 - similarity**2) ** 0.5 * off
    most = min(size * size, 1024)
    there, back = ((index.nearest(x, most) == index.nearest(y, 1)).argmax(1) + most * ~(index.nearest(x, most) == index.nearest(y, 1)).any(1)
                   for x, y in ((at, moved), (moved, at)))
    visits = int(np.quantile(np.minimum(there, back), recall)) + 1  # a pair is found from either side
    return MultiIndex(index.left, index.right, min(visits, most))


def _unit(vectors: DataFrame) -> DataFrame:
    """(vec_id, unit) of the vectors that have a direction."""
    values = F.transform("embedding", lambda x: x.cast("double"))
    largest = F.array_max(F.transform(values, F.abs))
    sound = F.col("embedding").isNotNull() & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = vectors.where(sound).select("vec_id", values.alias("v"), largest.alias("m")).where("m > 0").select("vec_id", F.transform("v", lambda x: x / F.col("m")).alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    return scaled.select("vec_id", F.transform("v", lambda x: x / norm).alias("unit"))


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _compare(index: MultiIndex, similarity: float):
    """Compare the members of a part of the grid with the vectors that visit it."""
    size = len(index.left)

    def compare(table: pa.Table) -> pa.Table:
        visitor = table.column("visitor").to_numpy(zero_copy_only=False)
        ids, copies, cells = (table.column(n).to_numpy() for n in ("vec_id", "copies", "cell"))
        vectors, visited = _matrix(table.column("unit")), _matrix(table.column("visited"))
        q, m = np.flatnonzero(visitor), np.flatnonzero(~visitor)
        found = [np.zeros((3, 0), np.int64)]
        for at in range(0, len(q), 512):
            x, y = np.nonzero(vectors[q[at:at + 512]] @ vectors[m].T >= similarity)
            x, y = q[at + x], m[y]
            # They meet again where x is a member if y visits that part too. Then the smaller id's visit counts.
            again = (visited[y] // size == cells[x][:, None] // size).any(1)
            once = (~again | (ids[x] < ids[y])) & (ids[x] != ids[y])
            x, y = x[once], y[once]
            found.append(np.stack([np.concatenate([ids[x], ids[y]]), np.concatenate([ids[y], ids[x]]), np.concatenate([copies[y], copies[x]])]))
        a, b, weight = np.concatenate(found, 1)
        own, at = np.unique(a, return_inverse=True)
        other = np.searchsorted(own, b)
        low = own.copy()  # the smallest id reachable within this part
        while True:
            new = low.copy()
            np.minimum.at(new, at, low[other])
            if (new == low).all():
                break
            low = new
        links = np.bincount(at, weight, len(own)).astype(np.int64) if len(own) else np.zeros(0, np.int64)
        return pa.table({"vec_id": own, "low": low, "links": links})

    return compare


def _links(units: DataFrame, rows: int, similarity: float, recall: float) -> DataFrame:
    """(vec_id, n_links, component) of about ``rows`` unit vectors of the same length."""
    # Equal vectors take part once, with their number.
    groups = stored(units.groupBy("unit").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    share = min(1.0, SAMPLE / rows)
    picked = groups.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30)).select("unit").limit(2 * SAMPLE).collect()
    sample = np.array([r.unit for r in picked or groups.select("unit").limit(1).collect()])
    index = fit(sample, rows, similarity, recall)
    size = len(index.left)

    def visit(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                cells = index.nearest(_matrix(part.column(2)), index.visits)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cells[:, 0]), pa.array(list(cells), pa.list_(pa.int64()))],
                                                 names=["vec_id", "copies", "unit", "cell", "visited"])

    placed = stored(groups.select(F.col("id").alias("vec_id"), "copies", "unit")
                          .mapInArrow(visit, "vec_id long, copies long, unit array<double>, cell long, visited array<long>"), "placed-vectors")
    # Cells with the same left codeword share a part of the grid. Members and
    # visitors of a large part are cut into blocks; every two blocks meet once.
    line = lambda cell: F.floor(cell / size)
    members = placed.withColumn("line", line(F.col("cell")))
    visitors = placed.withColumn("line", F.explode(F.array_distinct(F.transform("visited", line))))
    blocks = (members.groupBy("line").agg(F.ceil(F.count("*") / BLOCK).alias("member_blocks"))
                     .join(visitors.groupBy("line").agg(F.ceil(F.count("*") / BLOCK).alias("visitor_blocks")), "line"))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    sides = (members.join(blocks, "line").withColumns({"m": block("member_blocks"), "v": each("visitor_blocks"), "visitor": F.lit(False)})
                    .unionByName(visitors.join(blocks, "line").withColumns({"m": each("member_blocks"), "v": block("visitor_blocks"), "visitor": F.lit(True)})))
    found = stored(sides.groupBy("line", "m", "v").applyInArrow(_compare(index, similarity), "vec_id long, low long, links long"), "vector-links")

    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("low").alias("b")))
    classes = (groups.select("unit", F.col("id").alias("vec_id"), "copies").join(counts, "vec_id", "left")
                     .join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left")
                     .select("unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component")))
    return units.join(classes, "unit").select("vec_id", "n_links", "component")


def similar_vectors(vectors: DataFrame, similarity: float = 0.9, recall: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other vectors found with a cosine of at least
    ``similarity``; ``component_id`` is the smallest ``vec_id`` that links lead to,
    and that vector is kept. Vectors that are null, zero or empty, or that hold null or
    non-finite numbers, have no links; vectors of different lengths are never linked.
    Ids must be distinct; other columns are ignored."""
    units = stored(_unit(vectors), "unit-vectors")
    lengths = units.groupBy(F.size("unit").alias("n")).count().where("count > 1").collect()  # one for each model that made embeddings
    found = [_links(units.where(F.size("unit") == n), rows, similarity, recall) for n, rows in lengths]
    result = reduce(DataFrame.unionByName, found, units.sparkSession.createDataFrame([], "vec_id long, n_links long, component long"))
    return (vectors.select("vec_id").join(result, "vec_id", "left")
                   .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
                   .withColumn("kept", F.col("vec_id") == F.col("component_id")))
