"""Toxicity of documents from the toxicity of their sentences.

Only documents have labels. A document is toxic if any sentence is, so its score
is the noisy-or of its sentences' scores, and the weights of words are learned
through it. The sentence scores then show where the offence is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modspark.llm.samples import per_class
from modspark.llm.storage import stored
from modspark.llm.words import Words, byte_set, mixed, text_bytes

LETTERS = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
SENTENCE_END = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])
# Words count as a whole and by their first bytes, which endings leave alone.
HEADS = (4, 5, 6)
BIAS = -10.0  # log odds of a sentence without any telling word
BACKGROUND = 1e-4  # what the fit adds to every document, so that it can start from weights of 0
STEP = 1000  # texts scored at once


@dataclass(frozen=True)
class ToxicityModel:
    """The features that tell, in order, and the weight of each."""

    features: np.ndarray
    weights: np.ndarray

    def find(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where known features are in a flat array, and which they are."""
        if not len(self.features):
            return np.zeros((2, 0), np.int64)
        may = np.zeros(1 << 16, bool)
        may[self.features >> 15] = True
        places = np.flatnonzero(may[features >> 15])
        which = np.minimum(np.searchsorted(self.features, features[places]), len(self.features) - 1)
        known = self.features[which] == features[places]
        return places[known], which[known]


class _Sentences:
    """Features of the words of many texts, by sentence."""

    def __init__(self, column: pa.Array):
        self.data, self.bounds = text_bytes(column)
        words = Words(self.data, self.bounds, LETTERS, HEADS)
        self.features = np.stack([(mixed(k) >> np.uint64(33)).astype(np.int32) for k in (words.hashes, *words.heads)], 1)
        stops = np.cumsum(SENTENCE_END[self.data], dtype=np.int64)
        doc = np.repeat(np.arange(len(column)), np.diff(words.first))
        place = (stops[words.begin] if len(stops) else np.zeros(0, np.int64)) + doc
        new = np.ones(len(place), bool)
        new[1:] = np.diff(place) > 0
        self.start = np.flatnonzero(new)  # each sentence's first word
        self.doc = doc[self.start]
        self.sentence = np.cumsum(new) - 1  # of each word
        self.begin = words.begin[self.start]
        self.end = words.end[np.append(self.start[1:], len(place)) - 1] if len(place) else self.begin

    def scores(self, model: ToxicityModel) -> np.ndarray:
        """The log odds of every sentence; a feature counts once in each."""
        places, which = model.find(self.features.ravel())
        sentence = self.sentence[places // self.features.shape[1]]
        once = np.unique(sentence * (len(model.features) + 1) + which)
        sentence, which = np.divmod(once, len(model.features) + 1)
        return np.bincount(sentence, model.weights[which], len(self.start)) + BIAS


def evidence(log_odds: np.ndarray) -> np.ndarray:
    """What sentences add to minus the log of the chance that their document is clean.

    One without telling words adds exactly 0, so length alone never makes a document toxic."""
    return np.logaddexp(0, log_odds) - np.logaddexp(0, BIAS)


def noisy_or(log_odds: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """The chance that at least one of a document's sentences is toxic."""
    return -np.expm1(-np.bincount(doc, np.maximum(evidence(log_odds), 0), n))


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 3000, steps: int = 80, most: int = 20_000) -> ToxicityModel:
    """Learn from documents (doc_id, text) and their labels (doc_id, toxic).

    At most about ``per_label`` documents of each label are used, spread over the
    whole corpus, and the ``most`` features that toxic documents have most more often
    than others. Equal texts count once. Labels other than 0 and 1 are ignored. Without
    both labels the model gives every text a score of 0."""
    chosen = per_class(labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")), "toxic", per_label)
    # The sample is bounded, so it may be sent to every task that scans documents.
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", F.xxhash64("text").alias("doc"))
                  .dropDuplicates(["doc"]))
    sample = stored(sample, "toxicity-sample")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0))
    known = np.sort(np.array([r.feature for r in _telling(sample, sizes, most).collect()], np.int32))

    def telling(batches):
        for found, batch in _parts(batches):
            places, which = ToxicityModel(known, known).find(found.features.ravel())
            once = np.unique(found.sentence[places // found.features.shape[1]] * (len(known) + 1) + which)
            sentence, which = np.divmod(once, len(known) + 1)
            rows = pa.array(found.doc[sentence])
            yield pa.RecordBatch.from_arrays([batch.column(2).take(rows), batch.column(1).take(rows), pa.array(sentence), pa.array(which)],
                                             names=["doc", "toxic", "sentence", "feature"])

    rows = sample.mapInArrow(telling, "doc long, toxic int, sentence long, feature long").toArrow()
    return _descend(known, *(rows.column(n).to_numpy() for n in ("doc", "toxic", "sentence", "feature")), steps)


def _parts(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, STEP // 4):
            part = batch.slice(at, STEP // 4)
            yield _Sentences(part.column(0)), part


def _telling(sample: DataFrame, sizes: dict[int, int], most: int, least: int = 10, factor: float = 3.0) -> DataFrame:
    """(feature): those of ``least`` toxic documents that are ``factor`` times as common there as in clean ones."""

    def count(batches):
        for found, batch in _parts(batches):
            width = found.features.shape[1]
            doc = np.repeat(found.doc[found.sentence], width)
            own = np.unique(doc << 32 | found.features.ravel().astype(np.int64))
            toxic = batch.column(1).to_numpy()[own >> 32]
            feature, at = np.unique(own & 0xFFFFFFFF, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(feature), *(pa.array(np.bincount(at[toxic == k], minlength=len(feature))) for k in (1, 0))],
                                             names=["feature", "toxic", "clean"])

    counts = sample.mapInArrow(count, "feature long, toxic long, clean long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ratio = (F.col("toxic") / sizes[1]) / ((F.col("clean") + 1) / sizes[0])
    return counts.where((F.col("toxic") >= least) & (ratio >= factor)).orderBy(F.desc(ratio), "feature").limit(most).select("feature")


def _descend(known: np.ndarray, doc: np.ndarray, toxic: np.ndarray, sentence: np.ndarray, feature: np.ndarray, steps: int, penalty: float = 4.0) -> ToxicityModel:
    """Adam on the log loss of documents plus ``penalty`` times the sum of the weights.

    Weights are never negative: words can make a sentence toxic, none excuses it.
    With the penalty, words that a few documents happen to share stay at 0. Sentences
    and documents without any known feature add nothing and are left out."""
    _, first, doc = np.unique(doc, return_index=True, return_inverse=True)
    label = toxic[first]
    _, first, sentence = np.unique(doc * (int(sentence.max(initial=0)) + 1) + sentence, return_index=True, return_inverse=True)
    doc = doc[first]
    w, mean, square = np.zeros((3, len(known)))
    for step in range(1, steps + 1):
        z = np.bincount(sentence, w[feature], len(doc)) + BIAS
        p = np.exp(-np.logaddexp(0, -z))
        clean = np.bincount(doc, evidence(z), len(label)) + BACKGROUND
        slope = np.where(label == 1, -1 / np.expm1(np.clip(clean, 1e-9, 500)), 1.0)
        grad = np.bincount(feature, (slope[doc] * p)[sentence], len(known)) + penalty
        mean += 0.1 * (grad - mean)
        square += 0.01 * (grad * grad - square)
        w = np.maximum(w - 0.2 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8), 0)
    return ToxicityModel(known[w > 0], w[w > 0])


def _score(column: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, _Sentences, np.ndarray]:
    """The scores of some texts, their sentences, and the log odds of those."""
    found = _Sentences(column)
    odds = found.scores(model)
    return noisy_or(odds, found.doc, len(column)), found, odds


def score_documents(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """(doc_id, score, offending) of every row of ``docs`` (doc_id, text).

    ``offending`` lists the sentences that alone reach ``threshold``, in text
    order. A text without words, or null, has score 0 and no sentences. Repeated
    rows give a row each; other columns are ignored."""
    limit = np.log(threshold / (1 - threshold))

    def score(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, STEP):
                batch = whole.slice(at, STEP)
                scores, found, odds = _score(batch.column(1), model)
                offending = [[] for _ in range(batch.num_rows)]
                for k in np.flatnonzero(odds >= limit).tolist():
                    offending[found.doc[k]].append(found.data[found.begin[k]:found.end[k]].tobytes().decode("utf-8", "replace"))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(offending, pa.list_(pa.string()))],
                                                 names=["doc_id", "score", "offending"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, offending array<string>")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all columns."""
    text = docs.columns.index("text")

    def keep(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, STEP):
                batch = whole.slice(at, STEP)
                yield batch.filter(pa.array(_score(batch.column(text), model)[0] < threshold))

    return docs.mapInArrow(keep, docs.schema)
