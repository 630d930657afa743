"""Removal of repeated and nearly repeated lines.

An exact set-similarity join of lines on their distinct words, written with
DataFrame functions only. A line's words are ordered from rare to frequent;
similar lines must share one of the first fifth. Sizes, the positions of the
shared word and a bitmap of each line rule out most other pairs, the rest are
compared in full. A line goes if one that comes earlier in the corpus is similar.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modspark.llm.storage import stored, stored_for_now

BUCKET_BITS = 18
SMALL_GROUP = 4
# Words repeat, so a dictionary for each file halves the table of words; by default Parquet gives up at 1 MB.
WITH_DICTIONARY = {"parquet.dictionary.page.size": str(8 << 20)}
PARITIES = ("low_parities", "high_parities")
MEASURES = ("n", "position", *PARITIES)
# Rare words are met one share after the other, so that a join's shuffle takes a part of the room.
SHARES = 4


def _place() -> Column:
    """Where a line is: documents by id, lines from the top."""
    return F.struct("doc_id", "line")


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line, raw) of all lines."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "raw"))


def _lines_at(docs: DataFrame, places: DataFrame) -> DataFrame:
    """(doc_id, line, raw) of the lines at ``places`` (place).

    Texts travel to the places, not the words of every line, which take more room."""
    wanted = places.groupBy(F.col("place.doc_id").alias("id")).agg(F.collect_list("place.line").alias("wanted"))
    both = docs.select("doc_id", "text").join(wanted.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("id")))
    # The outer function splits a text once for all its lines.
    found = F.transform(F.array(F.split("text", "\n")), lambda lines: F.transform("wanted", lambda i: F.struct(i.alias("line"), F.get(lines, i).alias("raw"))))
    return both.select("doc_id", F.inline(F.flatten(found)))


def _with_words(lines: DataFrame) -> DataFrame:
    """(place, key, words) of those ``lines`` (doc_id, line, raw) that have words.

    ``words`` has the hashes of a line's distinct words, ``key`` is the same for lines
    with the same words. Case and spacing don't count."""
    odd = reduce(Column.__or__, (F.contains("raw", F.lit(c)) for c in "\t\x0B\f\r"))  # four searches are faster than a pattern
    spaced = F.when(odd, F.translate("raw", "\t\x0B\f\r", "    ")).otherwise(F.col("raw"))
    hashes = F.transform(F.split(F.lower(spaced), " "), lambda w: F.xxhash64(w))  # splitting at one character is much faster than at a pattern
    words = F.sort_array(F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit(""))))
    # Out of a generator the words are computed once; a plain column would be copied into every use.
    return (lines.select(_place().alias("place"), F.explode(F.array(words)).alias("words")).where(F.size("words") > 0)
                 .select("place", F.xxhash64("words").alias("key"), "words"))


def _bucket(word) -> Column:
    return F.shiftrightunsigned(word, 64 - BUCKET_BITS).cast("int")


def _frequencies(lines: DataFrame) -> bytes:
    """One byte for each bucket of words: three times the binary logarithm of its count."""
    counts = lines.select(F.explode("words").alias("w")).groupBy(_bucket("w").alias("bucket")).count()
    classes = bytearray(1 << BUCKET_BITS)
    for bucket, n in counts.select("bucket", F.least(F.lit(127), F.floor(3 * F.log2(F.col("count")))).cast("int")).collect():
        classes[bucket] = n
    return bytes(classes)


def _by_rarity(frequencies: bytes) -> Column:
    """A line's words from rare to frequent: each is its byte of ``frequencies``, then its hash without the last byte."""
    table = F.split(F.lit(",".join(map(str, frequencies))), ",").cast("array<tinyint>")  # much faster to look up than a binary
    often = lambda w: F.get(table, _bucket(w)).cast("long")
    return F.sort_array(F.transform("words", lambda w: F.shiftleft(often(w), 56).bitwiseOR(F.shiftrightunsigned(w, 8))))


def _parities() -> list[Column]:
    """128 bits in two columns, each bit flipped by every word that falls on it.

    Two lines differ in at least as many words as bits. With 64 bits, unlike lines of
    more than a hundred words would often look similar."""
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")

    def flipped(half: int) -> Column:
        bit = lambda w: F.when(w.bitwiseAND(64) == half, F.call_function("shiftleft", one, w.bitwiseAND(63).cast("int"))).otherwise(none)
        return F.aggregate("words", none, lambda bits, w: bits.bitwiseXOR(bit(w)))

    return [flipped(half).alias(name) for name, half in zip(PARITIES, (0, 64), strict=True)]


def _first_lines(lines: DataFrame) -> DataFrame:
    """(key, place, n, low_parities, high_parities, rare) of the first of all lines with the same words.

    ``rare`` has the rarest fifth of the words. Lines of fewer than four words are
    similar only to lines with the same words, so they need none."""
    n = F.size("words")
    rare = F.slice(_by_rarity(_frequencies(lines)), F.lit(1), F.when(n < 4, 0).otherwise(n - F.ceil(n * 4 / 5).cast("int") + 1))
    return (lines.select("key", F.struct("place", n.alias("n"), *_parities(), rare.alias("rare")).alias("line"))
                 .groupBy("key").agg(F.min("line").alias("line")).select("key", "line.*"))


def _repeating(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """(place) of each later line of ``pairs`` (later, earlier, apart) with a Jaccard similarity of 0.8 to an earlier one.

    One such earlier line is enough and most pairs are similar, so each line is compared
    with the nearest by its bitmap first, and only the lines unlike that with all others."""
    wanted = pairs.select(F.explode(F.array("later", "earlier")).alias("place")).distinct()
    sets = stored(_with_words(_lines_at(docs, wanted)).select("place", "words"), "line-words", WITH_DICTIONARY)

    def similar(pairs: DataFrame) -> DataFrame:
        both = (pairs.join(sets.select(F.col("place").alias("later"), F.col("words").alias("x")), "later")
                     .join(sets.select(F.col("place").alias("earlier"), F.col("words").alias("y")), "earlier"))
        common = F.size(F.array_intersect("x", "y"))
        return stored(both.where(common * 100 >= (F.size("x") + F.size("y") - common) * 80).select(F.col("later").alias("place")).distinct(), "similar-lines")

    found = similar(pairs.groupBy("later").agg(F.min(F.struct("apart", "earlier")).alias("nearest")).select("later", "nearest.earlier"))
    others = pairs.select("later", "earlier").join(found.select(F.col("place").alias("later")), "later", "left_anti")
    return found.unionByName(similar(others))


def _apart(x: str, y: str) -> Column:
    """By how many bits the lines of two rows differ."""
    return sum(F.bit_count(F.col(f"{x}.{c}").bitwiseXOR(F.col(f"{y}.{c}"))) for c in PARITIES).alias("apart")


def _fits(x: str, y: str) -> Column:
    """Whether the lines of two rows that share a rare word can be similar."""
    a, b = ({c: F.col(f"{t}.{c}") for c in MEASURES} for t in (x, y))
    return (5 * F.least(a["n"], b["n"]) >= 4 * F.greatest(a["n"], b["n"])) & (
        9 * F.least(a["n"] - a["position"], b["n"] - b["position"]) >= 4 * (a["n"] + b["n"])) & (
        9 * _apart(x, y) <= a["n"] + b["n"])


def _in_shares(members: DataFrame, meet: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``meet`` makes of all rows of ``members``, stored for one share of the words after the other."""
    shares = (members.where(F.pmod("word", F.lit(SHARES)) == i) for i in range(SHARES))
    return reduce(DataFrame.unionByName, [stored(meet(share), "line-meetings") for share in shares])


def _similar(docs: DataFrame, first: DataFrame) -> DataFrame:
    """(place) of every first line that is similar to an earlier one."""
    members = first.select("place", "n", *PARITIES, F.posexplode("rare").alias("position", "word"))
    heads = stored(members.groupBy("word").agg(F.min(F.struct("place", *MEASURES)).alias("head"), F.count("*").alias("size"))
                          .where(F.col("size") > SMALL_GROUP).select("word", "head"), "line-heads")

    # Most lines that repeat in a large group are like its first line; those that can be meet no other line of it yet.
    waits = F.coalesce(_fits("x", "x.head"), F.lit(False))

    def meet(share: DataFrame) -> DataFrame:
        x, y = share.join(heads, "word", "left").alias("x"), share.alias("y")
        met = (x.join(y, F.col("x.word") == F.col("y.word")).where(_fits("x", "y") & (F.col("x.place") > F.col("y.place")))
                .where(~waits | (F.col("y.place") == F.col("x.head.place"))))
        return met.select(F.col("x.place").alias("later"), F.col("y.place").alias("earlier"), _apart("x", "y"), waits.alias("waits"))

    near = stored(_in_shares(members, meet).groupBy("later", "earlier", "apart").agg(F.max("waits").alias("waits")), "line-candidates")
    found = _repeating(docs, near)

    # Lines that looked like a first line but aren't, and are like no other so far, meet the whole group.
    waiting = near.where("waits").select(F.col("later").alias("place")).distinct().join(found, "place", "left_anti")
    x = stored(members.join(waiting, "place", "left_semi"), "waiting-lines").alias("x")
    if x.isEmpty():
        return found

    def meet_all(share: DataFrame) -> DataFrame:
        met = x.join(share.alias("y"), F.col("x.word") == F.col("y.word")).where(_fits("x", "y") & (F.col("x.place") > F.col("y.place")))
        return met.select(F.col("x.place").alias("later"), F.col("y.place").alias("earlier"), _apart("x", "y"))

    rest = _in_shares(members, meet_all).distinct()
    return found.unionByName(_repeating(docs, stored(rest.join(near, ["later", "earlier"], "left_anti"), "line-candidates")))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line) of every line of ``docs`` (doc_id, text) that repeats an earlier one.

    Lines count from 0. Blank lines never repeat. Neither the order of words nor how
    often a line has each counts. Ids must be distinct."""
    with stored_for_now(_with_words(_lines(docs)), "lines", WITH_DICTIONARY) as lines:
        first = stored(_first_lines(lines), "first-lines")
        keys = stored(lines.select("place", "key"), "line-keys")
    similar = _similar(docs, first).withColumn("similar", F.lit(True))
    firsts = first.select("key", "place").join(similar, "place", "left").select("key", F.col("place").alias("first"), "similar")
    return (keys.join(firsts, "key")
                .where(F.col("similar") | (F.col("place") > F.col("first"))).select("place.*"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, n_lines, n_removed, text): every row of ``docs`` without its repeated lines.

    The other lines keep their order and spacing. A null text stays null, with no
    lines; a text whose lines all repeat becomes empty. Other columns are ignored."""
    removed = repeated_lines(docs).groupBy("doc_id").agg(F.collect_list("line").alias("removed"))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda _, i: ~F.array_contains("removed", i))
    return (docs.select("doc_id", "text").join(removed.hint("shuffle_hash"), "doc_id", "left")
                .select("doc_id", F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
                        F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text")))
