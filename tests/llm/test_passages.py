"""Repeated passages against a brute-force version."""

import random
from collections import Counter

from helpers_llm import ODD, documents, prose
from modspark.llm import repeated_passages


def by_hand(texts, length):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    for d in data:
        gone = set()
        for k in range(len(d) - length + 1):
            if counts[d[k:k + length]] > 1:
                gone.update(range(k, k + length))
        runs = sum(k - 1 not in gone for k in gone)
        yield len(d), len(gone), runs, bytes(b for k, b in enumerate(d) if k not in gone)


def check(spark, texts, length):
    found = {r.doc_id: tuple(r)[1:] for r in repeated_passages.without_repeated_passages(documents(spark, texts), length).collect()}
    assert {i: (n, gone, runs, bytes(kept)) for i, (n, gone, runs, kept) in found.items()} == dict(enumerate(by_hand(texts, length)))
    return found


def test_repeated_passages(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "STEP", 700)  # texts longer than a step
    passages = [prose(900 + k, 30 + 5 * k) for k in range(6)]
    rng = random.Random(4)
    texts = [*ODD, *ODD]
    for k in range(60):
        parts = [prose(k, rng.randrange(3, 40)), rng.choice(passages)[rng.randrange(60):], prose(100 + k, 9), rng.choice(passages)[:rng.randrange(50, 300)]]
        texts.append("".join(parts))
    texts += [texts[-1], "ab" * 400, passages[0] + "é" + passages[0], "\U0001f600" * 90, "中" * 50 + "x" + "中" * 60]
    assert sum(gone > 0 for _, gone, _, _ in check(spark, texts, 100).values()) > 40
    check(spark, texts, 37)


def test_a_string_of_just_the_length(spark):
    shared = prose(1, 100)[:400]
    found = check(spark, ["a" + shared + "b", "c" + shared + "d", "e" + shared[:399] + "f"], 400)
    assert found[0][1:] == (400, 1, b"ab") and found[2][1] == 0


def test_odd_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.without_repeated_passages(empty).count() == 0
    long = prose(5, 200)
    rows = spark.createDataFrame([(1, long), (1, long), (None, "x" + prose(6, 200)), (None, None), (2, prose(6, 200))], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_removed, bytes(r.kept)) for r in repeated_passages.without_repeated_passages(rows).collect())
    n = len(prose(6, 200))
    assert found == [(0, 0, b""), (0, n, b"x"), (1, len(long), b""), (1, len(long), b""), (2, n, b"")]
