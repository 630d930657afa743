"""Which token sets are compared in the search for near-duplicates."""

import random

from modspark.operators import campaigns


def jaccard(x, y):
    return len(x & y) / len(x | y)


def test_campaigns_compare_hardly_any_unrelated_texts(spark, monkeypatch):
    # Made up for the test: unrelated texts of a few common words.
    rng, compared, verified = random.Random(9), [], campaigns.verified
    monkeypatch.setattr(campaigns, "verified", lambda sets, pairs, least: compared.append(pairs.count()) or verified(sets, pairs, least))
    posts = [(f"p{k:03d}", "u", " ".join(rng.sample([f"w{i}" for i in range(100)], rng.randint(20, 40)))) for k in range(800)]
    assert campaigns.spam_campaigns(spark.createDataFrame(posts, "content_id string, user_id string, text_content string")).count() == 0
    assert sum(compared) < 80
