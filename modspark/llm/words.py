"""Words of many texts as 64-bit hashes, found with numpy on their UTF-8 bytes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21
_BASE = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column end to end, and where each text begins (and the last ends).

    A null is an empty text."""
    column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys so that every input bit reaches every output bit."""
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return keys ^ (keys >> np.uint64(33))


@lru_cache(1)
def _values() -> np.ndarray:
    """A 64-bit value for each byte; A-Z have those of a-z."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)
    values[65:91] = values[97:123]
    return values


@lru_cache(1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, b)]), dtype=np.uint64) for b in (_BASE, inverse))


class Words:
    """The maximal runs of ``inside`` bytes in each text.

    ``begin`` and ``end`` are byte positions, ``first[i]`` is the number of words
    before text ``i``. Hashes ignore the case of A-Z. ``heads`` asks for hashes of
    each word's first so many bytes too (of the whole word if it is shorter)."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, inside: np.ndarray, heads: tuple[int, ...] = ()):
        within = np.zeros(len(data) + 1, bool)
        within[:-1] = inside[data]
        starts = np.zeros(len(data) + 1, bool)
        starts[bounds] = True
        edge = np.empty(len(data) + 1, bool)
        edge[0], edge[1:] = True, starts[1:] | ~within[:-1]
        self.begin = np.flatnonzero(within & edge)
        ends = np.zeros(len(data) + 1, bool)
        ends[1:] = within[:-1] & (starts[1:] | ~within[1:])
        self.end = np.flatnonzero(ends)
        self.first = np.searchsorted(self.begin, bounds)
        self.hashes = np.empty(len(self.begin), np.uint64)
        self.heads = [np.empty_like(self.hashes) for _ in heads]
        at = 0
        while at < len(self.begin):  # so many whole words as fit a chunk
            start = self.begin[at]
            to = max(at + 1, int(np.searchsorted(self.end, start + CHUNK_BYTES, "right")))
            size = int(self.end[to - 1] - start)
            powers, inverse = _powers(max(CHUNK_BYTES, 1 << size.bit_length()))
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(_values()[data[start:start + size]] * powers[:size], out=sums[1:])
            b, e = self.begin[at:to] - start, self.end[at:to] - start
            self.hashes[at:to] = (sums[e] - sums[b]) * inverse[b]
            for out, n in zip(self.heads, heads, strict=True):
                out[at:to] = (sums[np.minimum(e, b + n)] - sums[b]) * inverse[b]
            at = to


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


VISIBLE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
