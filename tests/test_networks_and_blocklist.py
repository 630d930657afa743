"""Account networks and phrases for word lists, compared with plain recounts."""

import random
from itertools import combinations

import pytest
from modspark.operators.networks import linked_accounts


def networks_by_pairs(posts):
    """The same networks from all pairs of accounts; ``posts`` has (user, text) with plain words."""
    texts = {}
    for user, text in posts:
        if user is not None and text and len(text.split()) >= 5:
            texts.setdefault(user, set()).add(text)
    group = {u: {u} for u in texts}
    for a, b in combinations(texts, 2):
        if len(texts[a] & texts[b]) >= 2 and group[a] is not group[b]:
            group[a] |= group[b]
            for u in group[b]:
                group[u] = group[a]
    return {(u, min(g), len(g), len({t for t in texts[u] if any(t in texts[v] for v in g - {u})})) for u, g in group.items() if len(g) > 1}


@pytest.mark.parametrize("many", [0, 3, 64])
def test_networks_are_those_of_all_pairs(spark, many):
    # Made up for the test: one text that everybody posts, pairs of shared texts, and a user with many texts.
    pick = random.Random(5)
    text = lambda k: f"made up text number {k}"
    posts = [(f"u{k:02d}", text(0)) for k in range(60)]
    posts += [(f"u{pick.randrange(60):02d}", text(pick.randrange(1, 60))) for _ in range(110)]
    posts += [("u07", text(k)) for k in range(40, 70)] + [(None, text(1)), ("u01", None), ("u01", ""), ("u02", "too short"), ("u03", "too short")]
    frame = spark.createDataFrame(posts + posts[:50], "user_id string, text_content string")
    found = [tuple(r) for r in linked_accounts(frame, many).collect()]
    assert len(found) == len(set(found)) and set(found) == networks_by_pairs(posts)


def test_letter_case_and_punctuation_make_no_other_text(spark):
    posts = [("a", "One two THREE four five!"), ("b", "one, two three\tfour five"), ("a", "six 7 eight nine ten"), ("b", "Six... 7 eight nine  ten"),
             ("c", "one two three four five"), ("c", "five four three two one")]
    frame = spark.createDataFrame(posts, "user_id string, text_content string")
    assert {tuple(r) for r in linked_accounts(frame).collect()} == {("a", "a", 2, 2), ("b", "a", 2, 2)}
    assert linked_accounts(frame.limit(0)).count() == 0
