"""Toxicity, language and URL rules: held-out accuracy and odd rows."""

import re
import zlib

import numpy as np

from helpers_llm import ODD, documents, prose
import corpus_pipeline
from modspark.llm import language_id, toxicity, url_filter

# Stand-ins for insults, made up for the test.
INSULTS = ["glorfy", "snibber", "wazzock"]


def test_toxicity_is_learned_from_documents_and_found_in_sentences(spark):
    texts, labels = [], []
    for k in range(240):
        sentences = [prose(10 * k + j, 12) for j in range(6)]
        if k % 3 == 0:
            sentences[k % 6] += f" you {INSULTS[k % len(INSULTS) if k % 2 else 0]} you"
        texts.append(". ".join(sentences))
        labels.append((k, int(k % 3 == 0)))
    book = ". ".join(prose(k, 12) for k in range(20000))
    docs = documents(spark, [*texts, *ODD, book])
    model = toxicity.fit(docs, spark.createDataFrame([*[x for x in labels if x[0] < 160], (3, None), (5000, 1)], "doc_id long, toxic int"))
    rows = {r.doc_id: r for r in toxicity.score_documents(docs, model).collect()}
    held_out = [(rows[k].score >= 0.3) == bool(y) for k, y in labels if k >= 160]
    assert sum(held_out) >= 0.95 * len(held_out)
    assert all(0 <= r.score <= 1 for r in rows.values()) and len(rows) == len(texts) + len(ODD) + 1
    assert all(rows[len(texts) + k].score < 0.3 for k in range(len(ODD)))
    assert rows[len(texts) + len(ODD)].score == 0  # however long
    assert any(w in rows[162].offending[0] for w in INSULTS) and len(rows[162].offending) == 1
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if r.score < 0.3}


def test_doubtful_sentences_add_up():
    odds = np.full(60, np.log(0.047 / 0.953))
    score = toxicity.noisy_or(odds, np.zeros(60, int), 2)
    assert abs(score[0] - (1 - 0.953**60)) < 0.01 and score[1] == 0


def test_without_labels_nothing_is_toxic(spark):
    docs = documents(spark, ODD)
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.drop_toxic(docs, model).count() == len(ODD)


SAMPLES = {"en": "the weather with this thing which they were making there then", "de": "das wetter ist nicht schlecht und wir gehen auch noch durch den wald",
           "fr": "nous avons trouv\u00e9 les oiseaux dans la for\u00eat et ils \u00e9taient heureux"}


def test_languages(spark):
    rows = [(100 * n + k, " ".join(sorted(text.split(), key=lambda w: zlib.crc32(f"{w}{k}".encode()))[: 4 + k % 6]), lang)
            for n, (lang, text) in enumerate(SAMPLES.items()) for k in range(40)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 ?", None)], "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id % 2 = 0"))
    found = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    right = [found[i].lang_pred == lang for i, _, lang in rows if i % 2]
    assert sum(right) >= 0.95 * len(right)
    assert found[900].lang_pred == found[901].lang_pred == "und"
    assert language_id.drop_unknown(docs, model).count() == len(rows)
    assert language_id.identify(docs, language_id.fit(docs.where("false"))).where("lang_pred = 'und'").count() == len(rows) + 2


def test_documents_without_language_labels_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 ?", None), (3, None, None), (4, "\u4e2d", None)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 4}


RULES = [url_filter.Rule("allow", "com"), url_filter.Rule("block", "example.com", "/en/"), url_filter.Rule("allow", "www.example.com", "/en/"),
         url_filter.Rule("block", "net", "/es/"), url_filter.Rule("block", "a-host-with-a-very-long-name-that-needs-more-than-one-word.org", "/x/y/")]
URLS = [None, "", "no scheme.com/", "http://Example.COM/en/1", "http://www.example.com/en/1?x=/es/", "https://notexample.com/en/", "http://com/", "http://com",
        "http://evil.net/x.com/", "http://a.net/es/", "http://a.net/es", "http://a.net/?q=/es/", "ftp://x.net#/es/", "http://b://c.com/", "http://\u00e9.com/\u00fc",
        "http://a-host-with-a-very-long-name-that-needs-more-than-one-word.org/x/y/z", "http://x.com:80/", "http://x.com/" + "y" * 5000, "http://a.net/en\n/es/"]


def by_hand(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
    fits = [r for r in RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best.verdict if best else "allow"


def test_urls(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    rows = url_filter.judge_urls(pages, RULES).collect()
    assert {r.page_id: tuple(r)[1:] for r in rows} == {i: by_hand(u) for i, u in enumerate(URLS)}
    assert url_filter.judge_urls(pages.where("false"), RULES).count() == 0


def test_order_of_letters_tells_languages_of_one_script_apart(spark):
    # Made up for the test: both have the same letters and pairs of letters equally often, only threes differ.
    text = {"xa": "аабб" * 40, "xb": "ааабббаб" * 20}
    rows = [(k, text[lang][k % 8:], lang) for k in range(40) for lang in text]
    docs = spark.createDataFrame([(i, t, lang) for i, (_, t, lang) in enumerate(rows)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify(docs, language_id.fit(docs)).collect()}
    assert found == {i: lang for i, (_, _, lang) in enumerate(rows)}


def test_characters_of_any_width():
    text = "Aß中😀 z"
    found = language_id.characters(np.frombuffer(text.encode(), np.uint8)).tolist()
    assert found == [int.from_bytes(c.encode()) for c in text.lower()]
    cut = np.frombuffer("中中".encode()[1:-1], np.uint8)  # a piece may begin and end inside a character
    assert language_id.characters(cut).tolist() == [0xE4B8] and not len(language_id.characters(cut[:0]))
