"""Loading vocabulary files and encoding texts with them inside tasks.

Files are read where the job is built and travel with the tasks (they are a few
megabytes at most), so workers need no copy of them."""

from __future__ import annotations

import json
import os
from array import array
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np

from modspark.llm.pretokens import PieceEncoder, encode_texts

# How byte-level vocabularies write bytes as characters: printable ones stand for themselves.
_SHOWN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_HIDDEN = [b for b in range(256) if b not in _SHOWN]
BYTE_OF_CHAR = {chr(b): b for b in _SHOWN} | {chr(256 + i): b for i, b in enumerate(_HIDDEN)}


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 and rank."""
    return {b64decode(token): int(rank) for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())}


class JsonEncoder:
    """Encodes texts as a tokenizer .json file says, special strings included.

    For byte-level BPE with the common split pattern, pieces are found for many
    texts at once and only new pieces are encoded; any other tokenizer, and any
    text that holds a special string, goes through the tokenizer as a whole."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        self.special = [t["content"] for t in parts["added_tokens"]]
        ranks = self._ranks(parts)
        self.pieces = None
        if ranks:
            import tiktoken

            whole = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
            self.pieces = PieceEncoder(lambda pieces: [array("I", whole.encode_ordinary(p)).tobytes() for p in pieces])

    @staticmethod
    def _ranks(parts: dict) -> dict[bytes, int] | None:
        """Token bytes to id if ids follow the order of merges, else None."""
        split, model = parts["pre_tokenizer"] or {}, parts["model"]
        plain = (parts["normalizer"] is None and split.get("type") == "ByteLevel" and split.get("use_regex")
                 and not split.get("add_prefix_space") and model["type"] == "BPE" and not model.get("dropout"))
        if not plain:
            return None
        added = {t["id"] for t in parts["added_tokens"]}
        ranks = {bytes(BYTE_OF_CHAR[c] for c in token): i for token, i in model["vocab"].items() if i not in added}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        made = [model["vocab"][a + b] for a, b in pairs]
        return ranks if made == sorted(made) and len(made) + 256 == len(ranks) else None

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def __call__(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids (uint32) of every text, without begin or end tokens."""
        if self.pieces is None:
            yield from map(self._whole, texts)
            return
        odd = [any(s in t for s in self.special) for t in texts]
        ids = encode_texts(["" if o else t for t, o in zip(texts, odd, strict=True)], self.pieces)
        for text, is_odd, own in zip(texts, odd, ids, strict=True):
            yield self._whole(text) if is_odd else own


@lru_cache(2)
def json_encoder(definition: str) -> JsonEncoder:
    """One encoder for each worker process and tokenizer."""
    return JsonEncoder(definition)
