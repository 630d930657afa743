"""Phrases whose words occur together far more often than apart, by language.

Only the longest windows are counted: every word with the words after it in its
piece of text, padded at the end. Their leading columns are summed by ROLLUP, which
gives the count of every shorter phrase, of every word and of all words at once.

A window ends early where a phrase can't be frequent any more. Which pairs of words
are frequent is told by a first pass that counts hashes of words and of pairs; they
go into a filter of bounded size. What it lets through by mistake is counted like
the rest, so the filter changes no result.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modspark.llm.storage import stored
from modspark.llm.words import Words, byte_set, mixed, text_bytes

BREAKS = byte_set(*[(ord(c), ord(c)) for c in ".,;:!?"], (0x0A, 0x0D))
INSIDE = ~(BREAKS | byte_set((0x20, 0x20), (0x09, 0x09)))
LEAST_BITS, MOST_BITS = 20, 28  # binary logarithms of the filter's size
STEP = 1 << 19  # bytes looked at together, or one text
SALTS = 64
_PAIR = np.uint64(0xC2B2AE3D27D4EB4F)


class _Text:
    """Words of some texts with hashes of each word and of each pair in a piece, by language."""

    def __init__(self, column: pa.Array, language: np.ndarray):
        self.data, bounds = text_bytes(column)
        self.words = Words(self.data, bounds, INSIDE)
        n = len(self.words.begin)
        text = np.repeat(np.arange(len(column)), np.diff(self.words.first))
        piece = np.cumsum(BREAKS[self.data], dtype=np.int64)[self.words.begin] + text if n else text
        own = language.view(np.uint64)[text]
        self.text = text
        self.single = mixed(self.words.hashes + own)
        self.joined = np.append(np.diff(piece) == 0, np.zeros(min(n, 1), bool))  # with the next word
        self.pair = mixed(self.single * _PAIR + np.roll(self.single, -1))


def _parts(batches):
    for batch in batches:
        share = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy().astype(np.int64)) // STEP
        for a, b in pairwise([*np.flatnonzero(np.diff(share, prepend=-1)).tolist(), batch.num_rows]):
            part = batch.slice(a, b - a)
            yield part, _Text(part.column(1), part.column(2).to_numpy())


def _frequent(texts: DataFrame, least: int) -> np.ndarray:
    """A bit table with the hashes of all words and pairs that occur ``least`` times, and by chance others."""

    def count(batches):
        for _, t in _parts(batches):
            keys, n = np.unique(np.concatenate([t.single, t.pair[t.joined]]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

    keys = stored(texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("key"), "frequent-pairs")
    bits = min(max(int(16 * keys.count()).bit_length(), LEAST_BITS), MOST_BITS)
    at = F.shiftrightunsigned("key", 64 - bits) + 1  # Spark counts positions and buckets of bitmaps from 1
    parts = keys.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).collect()
    table = np.zeros((max(1, (1 << bits) // 32768), 4096), np.uint8)
    for r in parts:
        table[r.part - 1] = np.frombuffer(r.bits, np.uint8)
    return table.ravel()


def _has(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys >> np.uint64(64 - (len(table) * 8).bit_length() + 1)
    return table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1


def _distinct(group: np.ndarray, columns: list[np.ndarray], base: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct row of ``group`` and ``columns`` is first, and how often it occurs.

    Numbers in ``columns`` are below ``base``; after a 0 only zeros follow."""
    group, top = group.copy(), int(group.max(initial=0)) + 1
    for c in columns:
        longer = np.flatnonzero(c)
        _, again = np.unique(group[longer] * base + c[longer], return_inverse=True)
        group[longer] = top + again
        top += int(again.max(initial=0)) + 1
    return np.unique(group, return_index=True, return_counts=True)[1:]


def _windows(texts: DataFrame, table: np.ndarray, longest: int) -> DataFrame:
    """(lang, w1, w2, ..., n): the distinct windows of each part of the texts.

    Words that are not frequent have an empty window, which still counts them."""
    names = [f"w{k + 1}" for k in range(longest)]

    def count(batches):
        for part, t in _parts(batches):
            if not len(t.single):
                continue
            frequent = _has(table, t.single)
            goes_on = t.joined & _has(table, t.pair) & frequent & np.roll(frequent, -1)
            # Words by number; 0 stands for none.
            _, first, word = np.unique(t.words.hashes[frequent], return_index=True, return_inverse=True)
            number = np.zeros(len(frequent), np.int64)
            number[frequent] = word + 1
            first = np.flatnonzero(frequent)[first]
            spelled = [b""] + [t.data[a:b].tobytes().lower() for a, b in zip(t.words.begin[first], t.words.end[first], strict=True)]
            language, index = np.unique(part.column(2).to_numpy(), return_inverse=True)
            columns, more = [number], frequent.copy()
            for k in range(1, longest):
                more &= np.append(goes_on[k - 1:], np.zeros(k - 1, bool))[:len(more)]
                columns.append(np.where(more, np.roll(number, -k), 0))
            place, n = _distinct(index[t.text] * len(spelled) + number, columns[1:], len(spelled))
            words = pa.array(spelled, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([part.column(3).take(pa.array(t.text[place])), *(words.take(pa.array(c[place])) for c in columns), pa.array(n)],
                                             names=["lang", *names, "n"])

    return texts.mapInArrow(count, ", ".join(f"{c} string" for c in ["lang", *names]) + ", n long")


def _ranked(rows: DataFrame, first: int) -> DataFrame:
    """The ``first`` rows of each language by score; shares of a language are ranked apart before all of it."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    for keys in (["lang", "salt"], ["lang"]):
        salted = salted.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= first)
    return salted.drop("salt")


def _text(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, contained: int = 100, first: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``first`` phrases of each language in ``docs`` (text, lang).

    A phrase has 2 to ``longest`` words of one piece of text and occurs ``a`` times,
    at least ``least``. Cut in two, its parts occur ``l`` and ``r`` times and score
    1000 a n / (l r), rounded down, where the language has ``n`` words; the cut with the
    lowest score counts, of equal ones the first. A phrase is dropped if a longer
    one around it occurs at least ``contained`` per cent as often. Ties in score go to
    the more frequent phrase, then by bytes. Words are what blanks and tabs
    separate, A-Z as a-z; ``.,;:!?`` and line breaks end a piece. A null language is
    ``und``, a null text empty. Repeated rows count each; other columns are ignored."""
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select(F.lit(0).alias("i"), "text", F.xxhash64(lang).alias("key"), lang.alias("lang"))
    names = [f"w{k + 1}" for k in range(longest)]
    windows = stored(_windows(texts, _frequent(texts, least), longest).groupBy("lang", *names).agg(F.sum("n").alias("n")), "word-windows")
    words = F.array_compact(F.array(*names))
    # Padding is empty; columns that ROLLUP summed over are null.
    # Sums that end in padding repeat a shorter one; Spark drops them before they are shuffled.
    ends = F.coalesce(*[F.col(c) for c in reversed(names)], F.lit("-"))
    sums = windows.rollup("lang", *names).agg(F.sum("n").alias("n")).where(F.col("lang").isNotNull() & (ends != ""))
    sums = stored(sums.select("lang", words.alias("words"), "n").where((F.size("words") == 0) | (F.col("n") >= least)), "phrase-counts")
    total = sums.where("size(words) = 0").select("lang", F.col("n").alias("total"))
    counts = sums.where("size(words) > 0").select("lang", _text(F.col("words")).alias("phrase"), "n")

    phrases = sums.where("size(words) > 1").withColumnRenamed("n", "a")
    cuts = phrases.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", _text(F.col("words")).alias("phrase"), "a", "k", _text(F.slice("words", 1, F.col("k"))).alias("left"),
        _text(F.slice("words", F.col("k") + 1, F.size("words"))).alias("right"))
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
                  .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]).join(total, "lang")
                  .withColumns({"over": wide("a") * wide("total") * 1000, "under": wide("l") * wide("r")})
                  .groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("cut")))

    # Of the phrases around another, those one word longer occur most often.
    inner = F.array(F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words") - 1))
    around = (phrases.where("size(words) > 2").select("lang", F.explode(inner).alias("words"), "a")
                     .groupBy("lang", _text(F.col("words")).alias("phrase")).agg(F.max("a").alias("longer")))
    left = (scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < contained * F.col("a"), F.lit(True)))
                  .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    return _ranked(left, first).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
