"""Removal of passages that occur anywhere else in the corpus.

The suffixes of all texts are ordered through their first ``length`` bytes only,
most significant digits first; suffixes that are equal that far begin a repeated
window. Digits are fingerprints of stretches of bytes, so every pass is a
grouping that Spark shuffles:

1. Each window has a lead, the byte position among its first third whose next
   bytes hash lowest. Equal windows have equal leads, and neighbouring windows
   share theirs, so one row stands for some sixty suffixes. The first digit is the
   stretch after the lead that all windows with that lead contain.
2. The second digit is the whole stretch that a lead's windows cover. Where it
   occurs twice, all of them repeat. Where the first digit is alone, none does.
3. Only in what is left, the edges of repeated passages, every window is ordered
   by itself, through its full length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modspark.llm.storage import stored
from modspark.llm.words import mixed, text_bytes

STEP = 1 << 19  # windows looked at together
SEED_BYTES = 16  # whose hash chooses leads
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


@lru_cache(4)
def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd number and of its inverse, modulo 2^64."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(n, b, np.uint64)), dtype=np.uint64) for b in (base, pow(base, -1, 1 << 64)))


class Fingerprints:
    """64-bit fingerprints of any stretches of some bytes, by differences of one running sum."""

    def __init__(self, data: np.ndarray, base: int = _BASES[0], room: int = 0):
        powers, self.inverse = _powers(base, max(room, len(data)))
        values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(base))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[:len(data)], out=self.sums[1:])

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[begin]) * self.inverse[begin])


def _lead_spread(length: int) -> int:
    """Among how many of its first bytes a window's lead lies."""
    return max(1, length // 4)


def _leads(prints: Fingerprints, n: int, spread: int, seed: int) -> np.ndarray:
    """The lead of the window that begins at each of ``n`` positions: the first of the lowest seeds."""
    at = np.arange(n + spread - 1)
    keys = (prints.of(at, at + seed) & ~np.uint64(0xFFFFFFFF)) | at.astype(np.uint64)
    blocks = np.append(keys, np.full(-len(keys) % spread, ~np.uint64(0))).reshape(-1, spread)
    before = np.minimum.accumulate(blocks, 1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return (np.minimum(after[:n], before[spread - 1:spread - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _stretches(column: pa.Array, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, start, windows, lead, whole) for each run of windows with the same lead.

    ``start`` is where the first of the ``windows`` begins in its text; ``lead`` and
    ``whole`` are the two digits."""
    data, bounds = text_bytes(column)
    spread = _lead_spread(length)
    seed = min(SEED_BYTES, length - spread + 1)
    for at in range(0, len(data) - length + 1, STEP):
        part = data[at:at + STEP + length - 1]
        n = len(part) - length + 1
        prints = Fingerprints(part, room=STEP + length)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(np.clip(bounds, at, at + n)))
        inside = np.flatnonzero(np.arange(at + length, at + length + n) <= bounds[text + 1])
        if not len(inside):
            continue
        lead = _leads(prints, n, spread, seed)[inside]
        new = np.flatnonzero((np.diff(lead, prepend=-1) != 0) | (np.diff(text[inside], prepend=-1) != 0))
        first, last = inside[new], inside[np.append(new[1:], len(inside)) - 1]
        lead, text = lead[new], text[first]
        count = last - first + 1
        yield (text, first + at - bounds[text], count, prints.of(lead, lead + length - spread + 1).view(np.int64),
               mixed(prints.of(first, last + length) + count.astype(np.uint64)).view(np.int64))


def _within(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i]``, ``starts[i] + 1``, ... so many as ``counts[i]`` says, for every i in turn."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def _windows(batch: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """A row for every window of the stretches (start, windows, single) listed with each text."""
    data, bounds = text_bytes(batch.column(1))
    lists = batch.column(2)
    text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    start, count, single = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
    begin, size = start + bounds[text], count + length - 1
    cuts = np.searchsorted(np.cumsum(size), np.arange(STEP, size.sum() + STEP, STEP)) + 1
    for a, b in pairwise(np.unique(np.append(0, np.minimum(cuts, len(size))))):
        part = data[_within(begin[a:b], size[a:b])]
        first = _within(np.cumsum(size[a:b]) - size[a:b], count[a:b])
        digits = [pa.array(Fingerprints(part, base, 2 * STEP).of(first, first + length).view(np.int64)) for base in _BASES]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(np.repeat(text[a:b], count[a:b]))), pa.array(_within(start[a:b], count[a:b])),
             pa.array(np.repeat(single[a:b], count[a:b])), *digits], names=["key", "start", "single", "x", "y"])


def _key() -> Column:
    """The id of a row; texts without one are told apart by their hash."""
    return F.coalesce("doc_id", F.xxhash64("text")).alias("key")


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """(key, start, end) of stretches of bytes that lie in repeated windows, overlapping ones included."""
    texts = docs.select(_key(), "text")

    def read(batches):
        for batch in batches:
            for text, *columns in _stretches(batch.column(1), length):
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), *map(pa.array, columns)],
                                                 names=["key", "start", "windows", "lead", "whole"])

    stretches = texts.mapInArrow(read, "key long, start long, windows long, lead long, whole long")
    shared = stretches.groupBy("lead").count().where("count > 1")
    alive = stored(stretches.join(shared, "lead", "left_semi"), "stretches")
    classes = stored(alive.groupBy("lead", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("key", "start", "windows")).alias("first")), "stretch-classes")
    settled = alive.join(classes.where("copies > 1"), ["lead", "whole"], "left_semi")

    # Where stretches differ behind the same lead, one copy of each is enough to find windows that they share.
    several = classes.groupBy("lead").count().where("count > 1")
    edges = (classes.join(several, "lead", "left_semi").select("first.*", (F.col("copies") == 1).alias("single"))
                    .groupBy("key").agg(F.collect_list(F.struct("start", "windows", "single")).alias("edges")))
    windows = stored(texts.join(edges.hint("shuffle_hash"), "key")
                          .mapInArrow(lambda batches: (w for b in batches for w in _windows(b, length)), "key long, start long, single boolean, x long, y long"), "windows")
    repeated = windows.groupBy("x", "y").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    found = windows.where("single").join(repeated, ["x", "y"], "left_semi")
    return stored(settled.select("key", "start", (F.col("start") + F.col("windows") + length - 1).alias("end"))
                         .unionByName(found.select("key", "start", (F.col("start") + length).alias("end"))), "spans")


def _merged(start: np.ndarray, end: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The unions of overlapping or touching spans of each text, in order."""
    order = np.lexsort((start, text))
    start, end, text = start[order], end[order], text[order]
    room = int(end.max(initial=0)) + 1  # so that texts don't reach into each other
    reach = np.maximum.accumulate(end + text * room) - text * room
    new = np.append(True, (start[1:] > reach[:-1]) | (text[1:] != text[:-1]))[:len(start)]
    return start[new], reach[np.append(np.flatnonzero(new)[1:], len(start)) - 1] if len(start) else end, text[new]


def without_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs`` (doc_id, text).

    Every byte goes that lies in a string of ``length`` bytes which also begins
    anywhere else, in the same text or another. ``kept`` has the other bytes, which
    may cut a character in two. A null text is empty. A row that is there twice
    loses all passages of that length in both copies; rows of different texts must
    not share an id, but may have none. Other columns are ignored."""
    spans = repeated_spans(docs, length).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches):
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            lists = batch.column(2)
            text = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
            start, end, text = _merged(*(x.to_numpy() for x in lists.drop_null().flatten().flatten()), text)
            edge = np.zeros(len(data) + 1, np.int8)
            edge[start + bounds[text]] += 1
            edge[end + bounds[text]] -= 1
            stays = np.cumsum(edge[:-1], dtype=np.int8) == 0
            kept = np.append(0, np.cumsum(stays))[bounds]
            rest = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(data[stays])])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(bounds)), pa.array(np.diff(bounds) - np.diff(kept)), pa.array(np.bincount(text, minlength=len(batch))), rest.cast(pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (docs.select("doc_id", "text", _key()).join(spans.hint("shuffle_hash"), "key", "left").select("doc_id", "text", "spans")
                .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
