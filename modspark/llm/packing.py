"""Cost-balanced packing of documents into training sequences.

A sequence costs its tokens plus the attention inside its documents, which is
quadratic in the length of each. Documents are taken from the longest to the
shortest; each goes to the sequence that costs least so far among those with
room, and is cut where that sequence is full. Sequences thus fill up while long
documents spread evenly over them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from modspark.llm.tokenizers_io import json_encoder

SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
# Tokens that a task gathers before it packs them; the padding is under one sequence for each such block.
BLOCK_TOKENS = 1 << 22


def place(lengths: list[int], capacity: int, attention: float = 1.0) -> list[tuple[int, int, int, int, int]]:
    """Pack documents of the given lengths into sequences of ``capacity`` tokens.

    Returns (document, start, length, sequence, offset) for every piece.
    ``attention`` weighs a piece's quadratic cost, length**2 / capacity, against
    its linear cost. Pieces that fill a sequence alone are cut off first; the
    number of sequences is the least that holds all tokens."""
    pieces, rest = [], []
    count = 0
    for doc, n in enumerate(lengths):
        for start in range(0, n - capacity + 1, capacity):
            pieces.append((doc, start, capacity, count, 0))
            count += 1
        if n % capacity:
            rest.append((-(n % capacity), doc, n - n % capacity))
    open_sequences = [(0.0, count + k, 0) for k in range(-(sum(r[0] for r in rest) // capacity))]
    heapq.heapify(rest)
    while rest:
        left, doc, start = heapq.heappop(rest)
        cost, sequence, used = heapq.heappop(open_sequences)
        n = min(-left, capacity - used)
        pieces.append((doc, start, n, sequence, used))
        if n < -left:
            heapq.heappush(rest, (left + n, doc, start + n))
        if used + n < capacity:
            heapq.heappush(open_sequences, (cost + n + attention * n * n / capacity, sequence, used + n))
    return pieces


def _packed(documents: list[tuple[int, np.ndarray]], capacity: int, first: int) -> Iterator[pa.RecordBatch]:
    """The pieces of a block of documents, in batches of about a million tokens."""
    pieces = place([len(ids) for _, ids in documents], capacity)
    pieces.sort(key=lambda p: (p[3], p[4]))
    step = max(1, (1 << 20) // capacity)
    for at in range(0, len(pieces), step):
        part = pieces[at:at + step]
        rows = [(documents[d][0], s, n, len(documents[d][1]), first + q, o, documents[d][1][s:s + n].astype("<u4").tobytes())
                for d, s, n, q, o in part]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 6 + [pa.binary()], strict=True)],
                                         names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Encode and pack all documents; one row for each piece.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text is the end token alone. ``tokenizer`` is the path of a tokenizer
    .json file, ``end_id`` closes every document. ``ids`` holds a piece's ids as
    little-endian 32-bit integers. Each task packs what it reads, in blocks of
    bounded size, so nothing is shuffled; a repeated row is packed again."""
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def pack(batches):
        encode = json_encoder(definition)
        block, size, sequence = [], 0, TaskContext.get().partitionId() << 36
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(texts), strict=True):
                block.append((doc_id, np.append(ids, np.uint32(end_id))))
                size += len(ids) + 1
                if size >= BLOCK_TOKENS:
                    yield from _packed(block, capacity, sequence)
                    sequence += size // capacity + 1
                    block, size = [], 0
        if block:
            yield from _packed(block, capacity, sequence)

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)
