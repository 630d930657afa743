"""Token counts, byte-level BPE and packing against the public tokenizer libraries."""

import os
import random
import zlib

import numpy as np
import pytest

from helpers_llm import ODD, documents, prose
from modspark.llm import bpe, packing, pretokens, token_counts
from modspark.llm.tokenizers_io import read_ranks, vocabulary_path

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [*ODD, *ODD, "text <|endoftext|> here", *(prose(k, 50 * k) for k in range(8))]

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_pieces_are_those_of_the_split_pattern():
    import regex

    rng, pattern = random.Random(3), regex.compile(PATTERN)
    encoder = pretokens.PieceEncoder(lambda pieces: [(p + "|").encode("utf-32-le") for p in pieces], slot_bits=6, ids=500)
    alphabet = [*"ab's tre vlmd  \n\t1\u00b2\u00e9!?\u00a0\u4e2d", "'s", "'ll", "  "]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(3000)]
    found = ["".join(map(chr, ids)) for ids in pretokens.encode_texts(texts, encoder)]
    assert found == ["".join(p + "|" for p in pattern.findall(t)) for t in texts]


def test_a_long_text_is_cut_without_a_trace(monkeypatch):
    monkeypatch.setattr(pretokens, "CHUNK_CHARS", 50)
    texts = [prose(1, 400), "x" * 200, "   ".join("abc" for _ in range(60)), ""]
    joined = [("".join(map(chr, ids))) for ids in pretokens.encode_texts(texts, pretokens.PieceEncoder(lambda ps: [p.encode("utf-32-le") for p in ps]))]
    assert joined == texts


def test_counts_come_from_the_library_and_then_from_the_cache(spark, tmp_path):
    import sentencepiece

    path, cache = vocabulary_path("piece_bpe_32k.model"), str(tmp_path / "cache")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = {(i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(TEXTS)}
    for _ in range(2):
        found = token_counts.count_tokens(documents(spark, TEXTS), path, cache)
        assert {tuple(r) for r in found.collect()} == expected
    assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})


def test_transducer_encodes_like_tiktoken_and_decodes_to_the_text(spark):
    import tiktoken

    path = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    rows = bpe.round_trip(documents(spark, TEXTS), path).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert r.text == text


def test_decoding_waits_for_the_rest_of_a_character():
    tokens = dict(enumerate(bytes([b]) for b in range(256)))
    text = "\u00e9\u4e2d\U0001f600"
    assert list(bpe.decode_stream(list(text.encode()), tokens, step=1)) == ["", "\u00e9", "", "", "\u4e2d", "", "", "", "\U0001f600", ""]
    assert "".join(bpe.decode_stream([0xE4, 65], tokens)) == "\ufffdA"


def test_packed_pieces_hold_every_id_once(spark):
    from tokenizers import Tokenizer

    path = vocabulary_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [*TEXTS, prose(99, 3000)]
    ids = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in enumerate(texts)}
    rows = packing.pack_documents(documents(spark, texts), path, end_id=1, capacity=256).collect()
    sequences, found = {}, {i: [] for i in ids}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        assert zlib.crc32(r.ids) == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        assert r.doc_tokens == len(ids[r.doc_id])
        sequences[r.sequence_id] = r.offset + r.length
        found[r.doc_id] += range(r.start, r.start + r.length)
    assert all(sorted(found[i]) == list(range(len(x))) for i, x in ids.items())
    assert max(sequences.values()) <= 256
    assert sum(256 - n for n in sequences.values()) < 256 * 3  # a part of a sequence for each task


def test_long_documents_spread_over_sequences():
    pieces = packing.place([60, 60, 60, 5, 5, 5, 5, 5, 5, 5, 5, 5, 5, 5], 100)
    by_sequence = {}
    for doc, _, _, sequence, _ in pieces:
        by_sequence.setdefault(sequence, set()).add(doc)
    assert len(by_sequence) == 3
    assert all(len(docs & {0, 1, 2}) == 1 for docs in by_sequence.values())
