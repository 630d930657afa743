"""Rule patterns evaluated by Spark agree with Python regex semantics.

The strings are made up for the test: words glued to letters of other
scripts, digits and underscores, Unicode spaces, case-folding oddities, and
texts that contain a rule's literal without matching it.
"""

import re

import pytest
import regex
from pyspark.sql import functions as F

from modspark import policy
from modspark.functions.text import _one_sided_boundaries, matches, matches_hinted
from modspark.operators import triage as T

SAMPLES = [
    "", "kill you", "KILL   YOU", "kill you", "kill　myself now", "skill you", "kill yous",
    "kill_you", "_kill you", "kill you_", "1kill you", "ékill you", "killé you", "kill you2",
    "Kill you", "bomb threat!", "a bomb  threat.", "bombthreat", "child porn", "cp links",
    "cpx links", "xcp links", "fuck", "Fuck!", "fucking", "ass", "class", "pass ass", "a-ass-b",
    "ASŚ", "shiẗ", "damné", "bitch_", "ſhit", "buy now $5", "BUY  NOW $١٢",
    "click here to win", "free gift", "FREE\tmoney", "limited time offer", "act now before",
    "earn $100 daily", "bitcoin profit", "https://bit.ly/abc", "HTTPS://BIT.LY/abc", "http://bit.ly/_",
    "dm me for details", "dm  me for more", "nothing here", "kill", "killyou", "kill\nyou",
]

PATTERNS = list(policy.CRITICAL_PATTERNS) + list(policy.SPAM_PATTERNS) + [T.profanity_pattern()]


def test_one_sided_boundaries_keep_python_semantics():
    for p in PATTERNS:
        rewritten = _one_sided_boundaries(p)
        for s in SAMPLES:
            assert bool(re.search(p, s)) == bool(regex.search(rewritten, s)), (p, s)


def test_spark_matches_python(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(SAMPLES)], "i int, t string")
    cols = [matches(F.col("t"), p).alias(f"m{k}") for k, p in enumerate(PATTERNS)]
    hinted = ([matches_hinted(F.col("t"), p, h) for p, h in zip(policy.CRITICAL_PATTERNS, T.CRITICAL_HINTS)]
              + T.spam_flags(F.col("t")) + [T.profanity_flag(F.col("t"))])
    cols += [c.alias(f"h{k}") for k, c in enumerate(hinted)]
    rows = {r.i: r for r in df.select("i", *cols).collect()}
    for i, s in enumerate(SAMPLES):
        for k, p in enumerate(PATTERNS):
            want = bool(re.search(p, s))
            assert rows[i][f"m{k}"] == want, (p, s)
            assert rows[i][f"h{k}"] == want, ("hinted", p, s)


@pytest.mark.parametrize("k", range(len(policy.SPAM_PATTERNS)))
def test_spam_hints_are_necessary(k):
    p, hints, cs = policy.SPAM_PATTERNS[k], T.SPAM_HINTS[k], T.CASE_SENSITIVE[k]
    for s in SAMPLES:
        if re.search(p, s) and s.isascii():
            hay = s if cs else s.lower()
            assert any(h in hay for h in hints), (p, s)
