"""Vectorised pre-tokenisation for byte-level BPE vocabularies.

Byte-level BPE never merges across the pieces of its split pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

so equal pieces always give equal ids. :func:`encode_texts` finds the pieces of
many texts at once with numpy, hands pieces not seen before to an encoder, and
puts the ids together in text order.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np

OTHER, LETTER, NUMBER, SPACE, BREAK = range(5)
# Characters with the White_Space property.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
# Characters handled in one go; a longer text is cut where a piece surely starts.
CHUNK_CHARS = 1 << 21
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)


@lru_cache(1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)),
                        np.uint8, 0x110000)
    table[[ord(c) for c in WHITE_SPACE]] = SPACE
    return table


@lru_cache(1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    with np.errstate(over="ignore"):
        return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, b)]), dtype=np.uint64)
                     for b in (_BASE, inverse))


def _sections(text: str) -> Iterator[str]:
    """The text, cut before single spaces that follow a visible character if it is long.

    White space after a visible character always starts a new piece, and what
    follows never changes the pieces before it."""
    start = 0
    while len(text) - start > CHUNK_CHARS:
        cut = start + CHUNK_CHARS
        while (cut := text.find(" ", cut)) > 0 and text[cut - 1] in WHITE_SPACE:
            cut += 1
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def piece_starts(codes: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Mark the characters where a piece of the split pattern starts.

    ``classes`` has BREAK where two texts meet; those positions are marked too."""
    before = np.empty_like(classes)
    before[0], before[1:] = BREAK, classes[:-1]
    after = np.empty_like(classes)
    after[-1], after[:-1] = BREAK, classes[1:]
    start = classes != before
    space = classes == SPACE
    # The last white space before a visible character stands alone or joins it.
    start |= space & (after != SPACE) & (after != BREAK)
    joined = np.zeros_like(start)
    joined[1:] = (codes[:-1] == 32) & space[:-1]
    start &= ~(joined & ~space & (classes != BREAK))
    # Contractions start only at an apostrophe that starts a piece.
    quotes = np.flatnonzero((codes == 39) & start & (after == LETTER))
    if len(quotes):
        one = codes[np.minimum(quotes + 1, len(codes) - 1)]
        two = codes[np.minimum(quotes + 2, len(codes) - 1)]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros_like(short)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b)) & (quotes + 2 < len(codes))
        hit = short | long
        start[quotes[hit] + 1] = False
        ends = quotes[hit] + np.where(long[hit], 3, 2)
        start[ends[ends < len(start)]] = True
    return start


class PieceEncoder:
    """Encodes pieces and remembers their ids in a table of fixed size.

    ``encode`` turns distinct pieces into their ids as little-endian 32-bit
    integers. A piece has one possible slot; the first piece that takes a slot
    keeps it, and any other that falls there is encoded each time it comes."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], slot_bits: int = 21, ids: int = 1 << 23):
        self.encode, self.shift = encode, np.uint64(64 - slot_bits)
        self.keys = np.zeros(1 << slot_bits, np.uint64)
        self.begins, self.sizes = np.zeros(1 << slot_bits, np.int64), np.zeros(1 << slot_bits, np.int32)
        self.ids, self.used = np.zeros(ids, np.uint32), 0

    def __call__(self, keys: np.ndarray, piece: Callable[[int], str]) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each piece begin in ``self.ids`` and how many they are.

        ``piece(i)`` gives the text of the piece with ``keys[i]``. What is
        returned holds until the next call."""
        slots = keys >> self.shift
        found = self.keys[slots] == keys
        begins, sizes = self.begins[slots], self.sizes[slots].astype(np.int64)
        missing = np.flatnonzero(~found)
        if not len(missing):
            return begins, sizes
        new, example, which = np.unique(keys[missing], return_index=True, return_inverse=True)
        blobs = self.encode([piece(i) for i in missing[example].tolist()])
        n = np.fromiter(map(len, blobs), np.int64, len(blobs)) // 4
        if self.used + n.sum() > len(self.ids):
            if self.used:
                self.keys[:], self.used = 0, 0
                return self(keys, piece)
            self.ids = np.zeros(n.sum() * 2, np.uint32)
        # Pieces that find their slot free go first and stay; the others' ids are overwritten later.
        slots = new >> self.shift
        stays = self.keys[slots] == 0
        stays[stays] = np.diff(slots[stays], prepend=np.uint64(1 << 63)) != 0
        order = np.argsort(~stays, kind="stable")
        at = np.empty_like(n)
        at[order] = self.used + np.cumsum(n[order]) - n[order]
        self.ids[self.used:self.used + n.sum()] = np.frombuffer(b"".join([blobs[i] for i in order.tolist()]), np.uint32)
        slots = slots[stays]
        self.keys[slots], self.begins[slots], self.sizes[slots] = new[stays], at[stays], n[stays]
        self.used += int(n[stays].sum())
        begins[missing], sizes[missing] = at[which], n[which]
        return begins, sizes


def _encode_chunk(sections: list[str], encoder: PieceEncoder) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the sections in order, and the number of ids of each section."""
    joined = "\0".join(sections) + "\0"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    breaks = np.cumsum([len(s) + 1 for s in sections]) - 1
    classes = _classes()[codes]
    classes[breaks] = BREAK
    start = piece_starts(codes, classes)
    start[breaks] = True
    first = np.flatnonzero(start)
    last = np.append(first[1:], len(codes))
    keep = classes[first] != BREAK
    first, last = first[keep], last[keep]
    if not len(first):
        return np.zeros(0, np.uint32), np.zeros(len(sections), np.int64)
    with np.errstate(over="ignore"):
        powers, inverse = _powers(1 << max(21, len(codes).bit_length()))
        sums = codes + np.uint64(1)
        sums *= powers[:len(codes)]
        np.cumsum(sums, out=sums)
        keys = sums[last - 1]
        keys[1:] -= sums[first[1:] - 1]
        keys[:1] -= sums[first[:1] - 1] if first[0] else np.uint64(0)
        keys *= inverse[first]
        keys += (last - first).astype(np.uint64)
        keys ^= keys >> np.uint64(32)
        keys *= _BASE
        keys |= np.uint64(1)  # 0 marks a free slot
    begins, sizes = encoder(keys, lambda i: joined[first[i]:last[i]])
    ends = np.cumsum(sizes)
    begins -= ends - sizes
    ids = encoder.ids[np.repeat(begins, sizes) + np.arange(ends[-1])]
    upto = np.concatenate([[0], ends])[np.searchsorted(first, breaks)]
    return ids, np.diff(upto, prepend=0)


def encode_texts(texts: list[str], encoder: PieceEncoder) -> Iterator[np.ndarray]:
    """The ids (uint32) of every text in order."""
    batch, size, pending = [], 0, []

    def flush():
        nonlocal batch, size, pending
        ids, counts = _encode_chunk([s for s, _ in batch], encoder)
        at = 0
        for (_, final), n in zip(batch, counts.tolist(), strict=True):
            pending.append(ids[at:at + n])
            at += n
            if final:
                yield pending[0] if len(pending) == 1 else np.concatenate(pending)
                pending = []
        batch, size = [], 0

    for text in texts:
        sections = list(_sections(text)) if len(text) > CHUNK_CHARS else [text]
        for k, section in enumerate(sections):
            if batch and size + len(section) > CHUNK_CHARS:
                yield from flush()
            batch.append((section, k == len(sections) - 1))
            size += len(section) + 1
    if batch:
        yield from flush()
