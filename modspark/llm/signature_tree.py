"""Trees of set signatures that find which sets of a group may overlap enough.

The signature of a set is its size and a bitmap with a bit for each hashed
element. Sets of similar size lie side by side under a node, which has the
OR of their bitmaps and the range of their sizes. Two trees are walked
together from their roots: a pair of nodes is left as soon as no set under the one
can have the overlap with a set under the other that the similarity asks for.
All groups of a partition are walked at once, level by level, with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

WORDS = 16  # of 64 bits in a bitmap
FANOUT = 4
# Pairs of nodes tested at once; more wait their turn.
FRONTIER = 1 << 17


def bitmap(elements: np.ndarray) -> np.ndarray:
    """The bitmap of a set of 64-bit hashes."""
    bits = np.zeros(WORDS * 64, np.uint8)
    bits[(elements >> np.uint64(20)) % np.uint64(WORDS * 64)] = 1
    return np.packbits(bits).view(np.uint64)


@dataclass
class Level:
    """Nodes of one height; ``child`` to ``child_end`` are theirs in the level below."""

    group: np.ndarray
    bits: np.ndarray
    least: np.ndarray
    most: np.ndarray
    hidden: np.ndarray  # at most so many elements of a set share a bit with another of its elements
    joined: np.ndarray  # the component if all sets are in one, else -1
    child: np.ndarray
    child_end: np.ndarray

    def above(self) -> Level:
        """The nodes that hold up to FANOUT neighbours of a group each."""
        new = np.flatnonzero(np.diff(self.group, prepend=self.group[:1] - 1))
        rank = np.arange(len(self.group)) - np.repeat(new, np.diff(new, append=len(self.group)))
        start = np.flatnonzero(rank % FANOUT == 0)
        low, high = np.minimum.reduceat(self.joined, start), np.maximum.reduceat(self.joined, start)
        return Level(self.group[start], np.bitwise_or.reduceat(self.bits, start), np.minimum.reduceat(self.least, start),
                     np.maximum.reduceat(self.most, start), np.maximum.reduceat(self.hidden, start),
                     np.where(low == high, low, -1), start, np.append(start[1:], len(self.group)))

    def may_match(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether any set under node ``a`` may have a Jaccard similarity of 0.8 with one under ``b``.

        It needs 4/9 of the sum of both sizes in common."""
        ok = (5 * self.most[a] >= 4 * self.least[b]) & (5 * self.most[b] >= 4 * self.least[a])
        ok &= (self.joined[a] != self.joined[b]) | (self.joined[a] < 0)
        a, b = a[ok], b[ok]
        common = np.bitwise_count(self.bits[a] & self.bits[b]).sum(1, dtype=np.int64) + np.minimum(self.hidden[a], self.hidden[b])
        ok[ok] = 9 * np.minimum(common, np.minimum(self.most[a], self.most[b])) >= 4 * (self.least[a] + self.least[b])
        return ok


def candidates(group: np.ndarray, size: np.ndarray, bits: np.ndarray, component: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions that share a group, lie in different components and may be similar.

    Rows of a group are consecutive and best sorted by size."""
    if not len(group):
        return
    hidden = size - np.bitwise_count(bits).sum(1, dtype=np.int64)
    levels = [Level(group, bits, size, size, hidden, component, *np.zeros((2, len(group)), np.int64))]
    while len(levels[-1].group) > len(np.unique(group)):
        levels.append(levels[-1].above())
    roots = np.arange(len(levels[-1].group))
    waiting = [(len(levels) - 1, roots, roots)]
    while waiting:
        height, a, b = waiting.pop()
        if len(a) > FRONTIER:
            waiting.append((height, a[FRONTIER:], b[FRONTIER:]))
            a, b = a[:FRONTIER], b[:FRONTIER]
        ok = levels[height].may_match(a, b) if height else (a != b) & levels[0].may_match(a, b)
        a, b = a[ok], b[ok]
        if not height:
            yield a, b
        elif len(a):
            level = levels[height]
            steps = np.arange(FANOUT)
            left = np.broadcast_to(level.child[a][:, None, None] + steps[:, None], (len(a), FANOUT, FANOUT))
            right = np.broadcast_to(level.child[b][:, None, None] + steps, (len(a), FANOUT, FANOUT))
            real = (left < level.child_end[a][:, None, None]) & (right < level.child_end[b][:, None, None]) & (left <= right)
            waiting.append((height - 1, left[real], right[real]))
