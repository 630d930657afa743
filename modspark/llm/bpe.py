"""Byte-level BPE as a finite-state transducer.

In a BPE encoding every two neighbouring tokens would also stay apart if they
were encoded alone, and each prefix of the input has exactly one such sequence.
The transducer follows all tokens that may still be growing as threads of a
trie. What all threads agree on is final and is emitted; since a thread ends
after the longest token at the latest, output lags behind by a bounded number
of bytes. Sets of threads become numbered states when they first occur, so the
automaton is determinised only as far as the texts need it.
"""

from __future__ import annotations

import codecs
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from modspark.llm.pretokens import PieceEncoder, encode_texts
from modspark.llm.tokenizers_io import read_ranks

NONE = -1  # stands for the token before a piece's first
END = 1 << 40  # a rank above all others


class BpeTransducer:
    """Encodes pieces of bytes by the ranks of their merges."""

    def __init__(self, ranks: dict[bytes, int], max_moves: int = 200_000):
        self.ranks, self.max_moves = ranks, max_moves
        self.tokens = {rank: token for token, rank in ranks.items()} | {NONE: b""}
        self.children: dict[int, int] = {}
        self.token_at: dict[int, int] = {}
        self.first_byte: dict[int, bytes] = {}
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self.children.setdefault(node << 8 | byte, len(self.children) + 1)
                self.first_byte[node] = token[:1]
            self.token_at[node] = rank
        self.left_edges: dict[int, list] = {}
        self.right_edges: dict[int, list] = {}
        self.first_ends = self._first_ends()
        self._reset()

    def _reset(self) -> None:
        start = (NONE, (((), 0),))
        self.states, self.numbers = [start], {start: 0}
        self.moves: dict[int, tuple[int, bytes]] = {}
        self.ends: dict[int, bytes] = {}

    def _first_ends(self) -> dict[int, int]:
        """For trie nodes with longer tokens below: the lowest rank at which one of those joins its first byte."""
        ends: dict[int, int] = {}
        for token in self.ranks:
            if len(token) > 1:
                head = token
                while len(head) > 1:
                    end, head = self.ranks.get(head, END), self._merge(head, 2)[0]
                node = 0
                for byte in token[:-1]:
                    node = self.children[node << 8 | byte]
                    ends[node] = min(ends.get(node, END), end)
        return ends

    def _may_grow(self, before: int, node: int) -> bool:
        """Whether any token below ``node`` could follow ``before``: its first byte must not merge backwards."""
        end = self.first_ends.get(node)
        if end is None:
            return False
        byte = self.first_byte[node]
        return before == NONE or not any(
            (rank := self.ranks.get(part + byte, END)) < part_end and rank <= end
            for part, part_end in self._edge(before, left=False))

    def merged(self, data: bytes) -> list[int]:
        """The encoding by definition: join the neighbours of lowest rank until none is left."""
        return [self.ranks[p] for p in self._merge(data, 1)]

    def _merge(self, data: bytes, least: int) -> list[bytes]:
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > least:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], END), i) for i in range(len(parts) - 1))
            if rank == END:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: int, left: bool) -> list[tuple[bytes, int]]:
        """The parts that stand at one edge of a token while it is put together.

        Each comes with the rank of the merge that ends it; the token itself is not
        ended. A token that merging its own bytes doesn't give has no edge."""
        edges = self.left_edges if left else self.right_edges
        known = edges.get(token)
        if known is None:
            known, data = [(self.tokens[token], END)], self.tokens[token]
            if self.merged(data) != [token]:
                known = []
            while known and len(data) > 1:
                halves = self._merge(data, 2)
                ended, data = self.ranks[data], halves[0 if left else 1]
                known.append((data, ended))
            edges[token] = known
        return known

    def _stay_apart(self, before: int, token: int) -> bool:
        """Whether two tokens, encoded alone side by side, come out unchanged.

        They don't if parts at their border merge before either has merged with its
        other neighbour. Of equal merges the one further left goes first."""
        right = self._edge(token, left=True)
        if before == NONE or not right:
            return bool(right)
        ranks = self.ranks
        for a, a_end in self._edge(before, left=False):
            for b, b_end in right:
                rank = ranks.get(a + b)
                if rank is not None and rank < a_end and rank <= b_end:
                    return False
        return True

    def _move(self, number: int, byte: int) -> tuple[int, bytes]:
        """Build the move of a state on a byte: the next state and what is emitted."""
        context, threads = self.states[number]
        following = []
        for pending, node in threads:
            node = self.children.get(node << 8 | byte)
            if node is None:
                continue
            before = pending[-1] if pending else context
            if self._may_grow(before, node):
                following.append((pending, node))
            token = self.token_at.get(node)
            if token is not None and self._stay_apart(before, token):
                following.append(((*pending, token), 0))
        shared = 0
        shortest = min(len(p) for p, _ in following)
        while shared < shortest and len({p[shared] for p, _ in following}) == 1:
            shared += 1
        final = following[0][0][:shared]
        state = (final[-1] if final else context, tuple((p[shared:], n) for p, n in following))
        after = self.numbers.setdefault(state, len(self.states))
        if after == len(self.states):
            self.states.append(state)
        move = self.moves[number << 8 | byte] = after, array("I", final).tobytes()
        return move

    def _end(self, number: int) -> bytes:
        """What is left to emit when the input ends: the thread that is at a token's end."""
        left = next(pending for pending, node in self.states[number][1] if node == 0)
        self.ends[number] = ids = array("I", left).tobytes()
        return ids

    def encode(self, piece: bytes) -> bytes:
        """The ids of one piece as little-endian 32-bit integers."""
        if len(self.moves) > self.max_moves:
            self._reset()
        if piece in self.ranks:
            return array("I", [self.ranks[piece]]).tobytes()
        moves, state, out = self.moves, 0, []
        for byte in piece:
            move = moves.get(state << 8 | byte)
            if move is None:
                move = self._move(state, byte)
            state, ids = move
            if ids:
                out.append(ids)
        end = self.ends.get(state)
        out.append(self._end(state) if end is None else end)
        return b"".join(out)


def decode_stream(ids: Iterable[int], tokens: dict[int, bytes], step: int = 1 << 16) -> Iterator[str]:
    """Decode ids part by part.

    Tokens may end inside a character: the UTF-8 decoder keeps its state between
    parts and gives the character when its last byte comes. Bytes that are no
    UTF-8 become U+FFFD."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for at in range(0, len(ids), step):
        yield decoder.decode(b"".join(map(tokens.__getitem__, ids[at:at + step])))
    yield decoder.decode(b"", final=True)


@lru_cache(2)
def _transducer(ranks: tuple[tuple[bytes, int], ...]) -> tuple[BpeTransducer, PieceEncoder]:
    transducer = BpeTransducer(dict(ranks))
    return transducer, PieceEncoder(lambda pieces: [transducer.encode(p.encode()) for p in pieces])


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids, text) of every row of ``docs``: its ids and the text decoded from them.

    ``ids`` are little-endian 32-bit integers in a binary column. A null text
    counts as an empty one and has no ids; repeated rows give a row each; other
    columns are ignored. ``ranks_path`` names a file of base64 tokens and ranks."""
    ranks = tuple(read_ranks(ranks_path).items())

    def convert(batches):
        transducer, encoder = _transducer(ranks)
        for batch in batches:
            rows, size = [], 0
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode_texts(texts, encoder), strict=True):
                rows.append((doc_id, ids.astype("<u4").tobytes(), "".join(decode_stream(ids.tolist(), transducer.tokens))))
                size += len(ids)
                if size > 1 << 21:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)

    return docs.select("doc_id", "text").mapInArrow(convert, "doc_id long, ids binary, text string")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = pa.int64(), pa.binary(), pa.string()
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                      names=["doc_id", "ids", "text"])
