"""Collocations against a plain recount."""

import random
import re
from collections import Counter

from helpers_llm import ODD
from modspark.llm import collocations

WORDS = ["New", "york", "city", "hall", "the", "of", "a", "river", "it's", "Été", "x-y", "(b)"]


def by_hand(rows, longest, least, first):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = [w for w in re.split("[ \t]", piece) if w]
            total[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = Counter()
    for (lang, *p), a in frequent.items():
        for i in range(len(p)):
            for j in range(i + 2, len(p) + 1):
                if j - i < len(p):
                    inside[(lang, *p[i:j])] = max(a, inside[(lang, *p[i:j])])
    found = {}
    for (lang, *p), a in frequent.items():
        if inside[(lang, *p)] >= a:
            continue
        parts = [(counts[(lang, *p[:k])], counts[(lang, *p[k:])]) for k in range(1, len(p))]
        score, _, le, r = min((1000 * a * total[lang] // (le * r), k, le, r) for k, (le, r) in enumerate(parts))
        found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), le, r))
    return {(lang, i + 1, p.decode(), -a, le, r, total[lang], -s) for lang, own in found.items() for i, (s, a, p, le, r) in enumerate(sorted(own)[:first])}


def test_collocations(spark, monkeypatch):
    monkeypatch.setattr(collocations, "STEP", 900)
    rng = random.Random(8)
    rows = [(t, "en") for t in ODD]
    for k in range(400):
        parts = []
        for _ in range(rng.randrange(40)):
            parts.append(rng.choice(["new york City hall", "the river of", "New  york", "a\ta", *WORDS, f"rare{rng.randrange(10**6)}"]) + rng.choice([" ", " ", " ", ", ", ".\n", "\t", "!"]))
        rows.append(("".join(parts), [None, "en", "fr"][k % 3]))
    docs = spark.createDataFrame([(i, t, lang, "x", 1) for i, (t, lang) in enumerate(rows)], "doc_id long, text string, lang string, phrase string, n int")
    for longest, least, first in ((5, 12, 40), (3, 60, 2000)):
        found = {tuple(r) for r in collocations.collocations(docs, longest, least, first=first).collect()}
        assert found == by_hand(rows, longest, least, first) and found
    assert collocations.collocations(docs.where("false")).count() == 0
    assert collocations.collocations(docs.where("text is null")).count() == 0
