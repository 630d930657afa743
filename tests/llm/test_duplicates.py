"""Exact, near and line duplicates against brute-force versions."""

import re

import numpy as np
import pytest

from helpers_llm import ODD, documents, edited, prose
from modspark.llm import embedding_dedup, exact_dedup, jaccard_join, line_dedup, signature_tree
from modspark.llm.components import connected_components

PASSAGE = prose(500, 60)
COPIES = [prose(k, 120) for k in range(12)]
TEXTS = [*ODD, *COPIES, *COPIES[:5], *(edited(t, s, s % 7) for s, t in enumerate(COPIES * 6)),
         *(edited(COPIES[0], s, 1) for s in range(60)), *(prose(700 + k, 80) + " " + PASSAGE for k in range(40)), prose(900, 4000)]


def components(ids, links):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_exact_duplicates(spark):
    rows = exact_dedup.duplicates(documents(spark, [*TEXTS, "One two", "x  y", "x\n\ty"])).collect()
    groups = {}
    for i, t in enumerate([*TEXTS, "One two", "x  y", "x\n\ty"]):
        groups.setdefault(re.sub("[ \t-\r]+", " ", t or ""), []).append(i)
    expected = {(i, min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)


def shingles(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def similar(x, y):
    return bool(x and y) and 100 * len(x & y) >= 80 * len(x | y)


def test_similar_documents(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 16)  # so that some groups are cut into blocks
    sets = [shingles(t) for t in TEXTS]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if similar(sets[i], sets[j])]
    expected = components(range(len(sets)), links)
    rows = jaccard_join.similar_documents(documents(spark, TEXTS)).collect()
    assert {tuple(r) for r in rows} == {(i, len(sets[i]), c) for i, c in expected.items()}
    assert len(rows) == len(TEXTS)


def test_trees_lose_no_similar_pair():
    rng = np.random.default_rng(5)
    base = [rng.integers(0, 2**63, n, dtype=np.uint64) for n in (5, 30, 200, 900)]
    sets = [np.unique(np.concatenate([b[rng.random(len(b)) < 0.93], rng.integers(0, 2**63, 1 + len(b) // 20, dtype=np.uint64)])) for b in base * 20]
    sets.sort(key=len)
    group = np.sort(rng.integers(0, 2, len(sets)))
    sizes = np.array([len(s) for s in sets])
    bits = np.stack([signature_tree.bitmap(s) for s in sets])
    found = {(a, b) for x, y in signature_tree.candidates(group, sizes, bits, np.arange(len(sets))) for a, b in zip(x.tolist(), y.tolist(), strict=True)}
    for b in range(len(sets)):
        for a in range(b):
            common = len(np.intersect1d(sets[a], sets[b]))
            if group[a] == group[b] and 5 * common >= 4 * (sizes[a] + sizes[b] - common):
                assert (a, b) in found
    assert len(found) < len(sets) ** 2 / 4


def test_components_of_a_long_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(0, 60)] + [(100, k) for k in range(101, 160)] + [(7, 7), (3, 2)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.id, r.component) for r in found} == {(k, 0) for k in range(1, 61)} | {(k, 100) for k in range(101, 160)}


# Made up for the test.
NOTICE = "copyright 2019 by the river club all rights reserved in every land"


@pytest.mark.parametrize("small_group", [1, 32])
def test_repeated_lines(spark, monkeypatch, small_group):
    monkeypatch.setattr(line_dedup, "SMALL_GROUP", small_group)
    lines = [prose(k, 5 + k) for k in range(30)]
    texts = [*ODD, "\n".join(lines[:10]), "\n".join(["", lines[3].upper(), "  " + lines[12], edited(lines[25], 1, 1), lines[12]]),
             "\n".join(lines[20:]), "\n".join(edited(lines[29], k, 1) for k in range(9)), "short\nshort\nnot short\n\n",
             NOTICE, NOTICE.replace("2019", "2024")]
    seen, expected = [], {}
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            own = set(line.lower().split())
            if not any(similar(own, x) for x in seen):
                kept.append(line)
            seen.append(own)
        expected[i] = None if text is None else "\n".join(kept)
    rows = line_dedup.without_repeated_lines(documents(spark, texts)).collect()
    assert {r.doc_id: r.text for r in rows} == expected
    assert expected[len(texts) - 1] == ""  # one word of twelve differs
    assert all(r.n_removed == r.n_lines - (r.text.count("\n") + 1 if r.text or r.n_lines > r.n_removed else 0) for r in rows if r.text is not None)


def test_long_unlike_lines_are_not_compared(spark, monkeypatch):
    compared = []
    repeating = line_dedup._repeating
    monkeypatch.setattr(line_dedup, "_repeating", lambda docs, pairs: compared.append(pairs.count()) or repeating(docs, pairs))
    lines = [" ".join(["shared", *(f"w{k}x{i}" for i in range(250))]) for k in range(20)]
    docs = documents(spark, ["\n".join(lines), edited(lines[3], 1, 5), *(edited("shared " * 3 + lines[k], k, 90) for k in range(4, 9))])
    assert sum(r.n_removed for r in line_dedup.without_repeated_lines(docs).collect()) == 1
    assert sum(compared) == 1


def test_similar_vectors(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 64)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 16))
    near = base[:60] + 0.15 * rng.normal(size=(60, 16))
    many = base[7] + 0.05 * rng.normal(size=(100, 16))
    sound = np.concatenate([base, near, many, np.tile(base[9], (30, 1)) * 2])
    short = rng.normal(size=(1, 5)).repeat(20, 0)  # another model's, all alike
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate([*odd, *sound.tolist(), *short.tolist()])]
    found = {r.vec_id: r for r in embedding_dedup.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumnRenamed("x", "y")).collect()}
    assert len(found) == len(rows)
    assert all(found[i].n_links == 0 and found[i].kept for i in range(len(odd)))
    unit = sound / np.linalg.norm(sound, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum(1) - 1
    links = np.array([found[i + len(odd)].n_links for i in range(len(sound))])
    assert (links <= true).all() and links.sum() >= 0.95 * true.sum()
    assert [found[i].n_links for i in range(len(rows) - 20, len(rows))] == [19] * 20


EMPTY = "doc_id long, text string"


def test_empty_tables(spark):
    empty = spark.createDataFrame([], EMPTY)
    assert exact_dedup.duplicates(empty).count() == 0
    assert jaccard_join.similar_documents(empty).count() == 0
    assert line_dedup.without_repeated_lines(empty).count() == 0
    assert embedding_dedup.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
