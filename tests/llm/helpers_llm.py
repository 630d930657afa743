"""Small document tables made up for the tests."""

import random

WORDS = ["river", "stone", "Lamp", "green", "walks", "under", "seven", "old", "quiet", "bridges", "of", "the", "and", "a"]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) * (rng.random() < 0.6) for _ in range(n))


def edited(text: str, seed: int, changes: int) -> str:
    rng = random.Random(seed)
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


# Null, empty, blank and odd texts that every operator must take.
ODD = [None, "", " ", "\n\t \n", "?!", "one", "One  two", "\u00e9\u00df\u4e2d \U0001f600\u200d", "x" * 3000, "a b c d e", "A b\tc d e", "it's 'twas we'll 12 3\u00b2"]


def documents(spark, texts):
    """A table with columns that operators don't know, some named like their own."""
    rows = [(i, t, i % 3, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score int, component string").repartition(3)
