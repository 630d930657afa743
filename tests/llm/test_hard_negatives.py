"""Hard negatives against a search through all pairs."""

import math

import numpy as np
from pyspark import TaskContext
from pyspark.sql import functions as F

from modspark.llm import hard_negatives as H

LABELS = "vec_id long, label int, embedding array<double>, score int"


def by_hand(rows, anchors, positives, negatives, low, high):
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows
             if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1], strict=True))
    fits = lambda a, b: a != b and len(whole[a][1]) == len(whole[b][1])
    for a in filter(anchors, whole):
        same = sorted((-score(a, b), b) for b in whole if fits(a, b) and whole[a][0] == whole[b][0])[:positives]
        others = sorted((-score(a, b), b) for b in whole if fits(a, b) and whole[a][0] != whole[b][0])
        for p, b in same:
            for rank, (n, c) in enumerate([(n, c) for n, c in others if -low * p <= -100 * n <= -high * p][:negatives]):
                yield a, b, rank + 1, c, -p, -n


def table(spark, smooth):
    rng = np.random.default_rng(3)
    centres = np.repeat(rng.normal(size=(4, 4)), 4, 1) if smooth else rng.normal(size=(4, 16))
    rows = [(i, i * 7 % 4, (0.6 * centres[i * 7 % 4] + 0.5 * centres[i % 3] + 0.3 * rng.normal(size=16)).round(1).tolist(), 1) for i in range(700)]
    rows += [(700 + k, 0, v, 1) for k, v in enumerate([None, [], [None] * 16, [math.nan] * 16, [math.inf] * 16, [0.0] * 16, [1.0, 2.0], [2.0, 1.0]])]
    rows += [(720, None, [1.0] * 16, 1), (None, 1, [1.0] * 16, 1), *((730 + k, k % 4, rows[5][2], 1) for k in range(40)), (790, 9, [-x for x in rows[10][2]], 1)]
    return rows, spark.createDataFrame([*rows, rows[4]], LABELS).repartition(3)


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(H, "ANCHOR_BLOCK", 30)
    monkeypatch.setattr(H, "ROW_BLOCK", 200)
    for smooth in (False, True):
        rows, frame = table(spark, smooth)
        found = [tuple(r) for r in H.hard_negatives(frame, F.col("vec_id") % 10 == 0, 5, 6, 30, 90).collect()]
        expected = list(by_hand(rows, lambda i: i % 10 == 0, 5, 6, 30, 90))
        assert sorted(found) == sorted(expected) and len(expected) > 1000
    assert H.hard_negatives(frame.where("false"), F.col("vec_id") % 10 == 0).count() == 0


def test_blocks_are_searched_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(H, "ROW_BLOCK", 50)
    rows = H.integer_vectors(table(spark, False)[1])
    task = lambda anchors, others: iter([(np.array([TaskContext.get().partitionId()]),)])
    found = H._search(H._blocks(rows, rows.where("vec_id % 10 = 0")), task, "task long").collect()
    assert len({r.task for r in found}) > 4


def test_bounds_hold_and_leave_little():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(500, 4)), 4, 1) + 0.1 * rng.normal(size=(500, 16))
    for segments in H.SEGMENTS:
        s = H.Summary.of(vectors, segments)
        least, most = s.bounds(s, slice(None))
        assert (least <= vectors @ vectors.T).all() and (most >= vectors @ vectors.T).all()
        assert (most - least).mean() < 1
