"""Language of documents by multinomial naive Bayes over character n-grams.

N-grams of letters are hashed into a fixed number of buckets. The log
probabilities form one small matrix, buckets by languages, that travels with the
tasks; a document's score is the sum of the rows of its n-grams.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from modspark.llm.samples import per_class
from modspark.llm.words import mixed, text_bytes

BITS = 15
LENGTHS = (1, 2, 3)
UNKNOWN = "und"
CHUNK_BYTES = 1 << 21
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _letters() -> np.ndarray:
    """Lower-case letters; other ASCII characters are a gap between words."""
    table = np.arange(256, dtype=np.uint32)
    table[:128] = 32
    table[97:123] = table[65:91] = np.arange(97, 123)
    return table


LOWER = _letters()


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_probability: np.ndarray  # buckets x languages


def characters(data: np.ndarray) -> np.ndarray:
    """The characters of UTF-8 ``data``, each as the number that its bytes make."""
    codes, more = LOWER[data], (data & 0xC0) == 0x80
    starts = np.flatnonzero(~more)
    out = codes[starts]
    wide = np.flatnonzero(out >= 0xC0)
    at = starts[wide] + 1
    while len(wide):
        goes_on = more[np.minimum(at, len(data) - 1)] & (at < len(data))
        wide, at = wide[goes_on], at[goes_on]
        out[wide] = out[wide] << np.uint32(8) | codes[at]
        at = at + 1
    return out


def buckets(data: np.ndarray) -> list[np.ndarray]:
    """The bucket of the n-gram that starts at each character, for each length.

    Gaps longer than one character count once."""
    codes = characters(data)
    gap = codes == 32
    codes = codes[~gap | np.append(True, ~gap[:-1])] if len(codes) else codes
    out, key = [], np.zeros(len(codes), np.uint64)
    for n in range(max(LENGTHS)):
        key = key[:max(0, len(codes) - n)] * MULTIPLIER + codes[n:]
        if n + 1 in LENGTHS:
            out.append((mixed(key + np.uint64((n + 1) << 32)) >> np.uint64(64 - BITS)).astype(np.int32))
    return out


def fit(docs: DataFrame, per_language: int = 4000) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang); rows without language or text are skipped.

    At most about ``per_language`` documents of each language are used, spread
    over the whole corpus."""
    rows = per_class(docs.where("lang is not null and text is not null").select("doc_id", "lang", "text"), "lang", per_language)

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            for lang, a, b in zip(batch.column(0).to_pylist(), bounds[:-1], bounds[1:], strict=True):
                own = sums.setdefault(lang, np.zeros(1 << BITS, np.int64))
                for at in range(a, b, CHUNK_BYTES):
                    own += sum(np.bincount(k, minlength=1 << BITS) for k in buckets(data[at:min(b, at + CHUNK_BYTES)]))
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([v.tobytes() for v in sums.values()], pa.binary())],
                                         names=["lang", "counts"])

    # A few tasks count the bounded sample, so a few small tables come back.
    parts = rows.select("lang", "text").repartition(16).mapInArrow(count, "lang string, counts binary").collect()
    languages = sorted({r.lang for r in parts})
    totals = np.zeros((1 << BITS, len(languages)))
    for r in parts:
        totals[:, languages.index(r.lang)] += np.frombuffer(r.counts, np.int64)
    smooth = totals + 0.5
    return LanguageModel(languages, np.log(smooth / smooth.sum(0)).astype(np.float32))


def _log_likelihood(data: np.ndarray, model: LanguageModel) -> np.ndarray:
    """The sum over all n-grams of a text, for each language."""
    total = np.zeros(len(model.languages))
    for at in range(0, len(data), CHUNK_BYTES):
        for keys in buckets(data[at:at + CHUNK_BYTES]):
            total += model.log_probability[keys].sum(0, dtype=np.float64)
    return total


def _lettered(column: pa.Array) -> pa.Array:
    return pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False)


def _predict(column: pa.Array, model: LanguageModel) -> tuple[list[str], list[float]]:
    data, bounds = text_bytes(column)
    names, scores = [], []
    for a, b, known in zip(bounds[:-1], bounds[1:], _lettered(column).to_pylist(), strict=True):
        if not known or not model.languages:
            names.append(UNKNOWN)
            scores.append(0.0)
            continue
        total = _log_likelihood(data[a:b], model)
        odds = np.exp(total - total.max())
        names.append(model.languages[int(odds.argmax())])
        scores.append(float(odds.max() / odds.sum()))
    return names, scores


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs`` (doc_id, text).

    ``score`` is the model's probability of ``lang_pred``. A text that is null or
    has no letter gets ``und`` with score 0, and so does every text if the model
    knows no language. Repeated rows give a row each; other columns are ignored."""

    def predict(batches):
        for batch in batches:
            names, scores = _predict(batch.column(1), model)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def drop_unknown(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text is in a language, with all columns.

    Dropped are texts that are null or have no letter, and those that are most like
    texts labelled ``und``. A model that knows no language drops only the former."""
    text = docs.columns.index("text")

    def keep(batches):
        for batch in batches:
            column = batch.column(text)
            yield batch.filter(pa.array([n != UNKNOWN for n in _predict(column, model)[0]], pa.bool_()) if model.languages else _lettered(column))

    return docs.mapInArrow(keep, docs.schema)
