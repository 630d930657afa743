"""Exact similarity join of documents on their word shingles.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles is 0.8 or more. Every linked pair shares one of the first fifth of its
shingles in any fixed order, so the documents that share such a shingle form the
groups in which signature trees search (see ``signature_tree``). The order puts
shingles of common passages last; groups stay small where passages repeat.

Most copies are joined before that by comparing each with one neighbour that has
the same minimum hashes. The trees then skip nodes whose documents are joined
already, so large families of near copies are never compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modspark.llm.components import connected_components
from modspark.llm.signature_tree import WORDS, bitmap, candidates
from modspark.llm.storage import stored
from modspark.llm.words import VISIBLE, Words, mixed, text_bytes

SHINGLE = 5
BUCKET_BITS = 20  # of the table that counts shingles by hash
PARTS = 64  # of that table, summed apart
BANDS, ROWS = 3, 3  # groups of minimum hashes
ID_BITS = 23  # of the bitmap that names documents to read again
BLOCK = 2048  # members of a group that are compared in one task
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_SEEDS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def _combined(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for every ``n`` words in a row."""
    total = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        total = total * _MULTIPLIER + words[k:k + len(total)]
    return mixed(total + np.uint64(n))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text as 64-bit hashes.

    Words are runs of bytes other than ASCII white space, A-Z count as a-z. A text
    of fewer than five words has one shingle, the whole; one without words, or null, none."""
    words = Words(*text_bytes(texts), VISIBLE)
    shingles = _combined(words.hashes, SHINGLE)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= SHINGLE:
            own = np.sort(shingles[a:b - SHINGLE + 1])
            yield own[np.append(True, own[1:] != own[:-1])]
        else:
            yield _combined(words.hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def _sets(batches, step: int = 500) -> Iterator[tuple[list[int], Iterator[np.ndarray]]]:
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            yield part.column(0).to_pylist(), shingle_sets(part.column(1))


def _batch(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def _signed(keys: np.ndarray) -> np.ndarray:
    return keys.view(np.int64)


HEAD = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("bands", pa.list_(pa.int64())),
                  ("signature", pa.binary()), ("part", pa.int32()), ("times", pa.binary())])


def _heads(batches):
    """A row for each document; at the end of the task, its counts of shingles by bucket in some rows."""
    times = np.zeros(1 << BUCKET_BITS, np.uint32)
    for ids, sets in _sets(batches):
        rows = []
        for doc_id, own in zip(ids, sets, strict=True):
            if not len(own):
                rows.append((doc_id, 0, None, None, None, None, None))
                continue
            np.add.at(times, own >> np.uint64(64 - BUCKET_BITS), 1)
            least = np.array([(own * s).min() for s in _SEEDS]).reshape(BANDS, ROWS)
            bands = _signed(mixed(_combined(least.ravel(), ROWS)[::ROWS] + np.arange(BANDS, dtype=np.uint64)))
            digest = np.array([own.sum(), np.bitwise_xor.reduce(mixed(own))], np.uint64)
            rows.append((doc_id, len(own), digest.tobytes(), bands, bitmap(own).tobytes(), None, None))
        yield _batch(HEAD, rows)
    yield _batch(HEAD, [(None, None, None, None, None, k, part.tobytes()) for k, part in enumerate(np.split(times, PARTS))])


def _frequent(found: DataFrame) -> np.ndarray:
    """Marks the buckets with clearly more shingles than chance puts there."""

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), np.uint32).astype(np.uint64) for x in table.column("times"))
        return pa.table({"part": table.column("part")[:1], "times": pa.array([total.tobytes()], pa.binary())})

    sums = found.where("part is not null").select("part", "times").groupBy("part").applyInArrow(add, "part int, times binary").collect()
    if not sums:
        return np.zeros(1 << BUCKET_BITS, bool)
    times = np.concatenate([np.frombuffer(r.times, np.uint64) for r in sorted(sums, key=lambda r: r.part)])
    return times > times.mean() + 6 * times.mean() ** 0.5 + 10


def _slot(column: str):
    return F.pmod(F.xxhash64(column), F.lit(1 << ID_BITS)).cast("long")


def _id_bitmap(ids: DataFrame) -> np.ndarray:
    """Bits of a fixed number of slots, set for those of ``doc_id`` in ``ids``."""
    at = _slot("doc_id") + 1  # Spark counts positions and buckets of bitmaps from 1
    parts = ids.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).collect()
    out = np.zeros(((1 << ID_BITS) // 32768, 32768), bool)
    for r in parts:
        out[r.part - 1] = np.unpackbits(np.frombuffer(r.bits, np.uint8), bitorder="little")
    return np.packbits(out.ravel())


def _read_again(docs: DataFrame, ids: DataFrame, convert, schema: str) -> DataFrame:
    """``convert(doc_id, shingles)`` of the documents in ``ids`` and, by chance, some others.

    Documents are picked by a bitmap of fixed size while they are scanned, so their
    texts are not shuffled. Callers join the result with the ids they want."""
    bits = _id_bitmap(ids)

    def read(batches):
        for batch in batches:
            slots = batch.column(2).to_numpy()
            batch = batch.filter(pa.array(bits[slots >> 3] >> (7 - (slots & 7)) & 1 == 1))
            for doc_ids, sets in _sets([batch]):
                yield from convert(doc_ids, sets)

    return docs.select("doc_id", "text", _slot("doc_id")).mapInArrow(read, schema)


def _linked(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose similarity is 0.8 or more, by their whole sets."""
    kind = pa.schema([("doc_id", pa.int64()), ("shingles", pa.binary())])

    def convert(ids, sets):
        rows = [(i, own.tobytes()) for i, own in zip(ids, sets, strict=True)]
        if rows:
            yield _batch(kind, rows)

    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= 80 * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(_read_again(docs, ids, convert, "doc_id long, shingles binary"), "shingle-sets")
    both = (pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
                 .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a"))
    return stored(both.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long"), "links")


def _neighbours(heads: DataFrame) -> DataFrame:
    """Pairs of each document and the first one that has the same minimum hashes."""
    bands = heads.select("doc_id", F.posexplode("bands").alias("band", "key"))
    first = bands.groupBy("band", "key").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    return bands.join(first, ["band", "key"]).where("doc_id > a").select("a", F.col("doc_id").alias("b")).distinct()


def _shared_at_least(n):
    """How many shingles the prefixes of similar documents of ``n`` shingles or more have in common."""
    return n // 32 + 1


def _prefixes(docs: DataFrame, representatives: DataFrame, common: np.ndarray) -> DataFrame:
    """(shingle, doc_id): the first shingles of each document, a fifth and a few more.

    Of the prefixes, similar documents share as many as those few at least.
    ``common`` marks the buckets of frequent shingles, which come last."""
    kind = pa.schema([("shingle", pa.int64()), ("doc_id", pa.int64())])

    def convert(ids, sets):
        keys, sizes = [np.zeros(0, np.uint64)], []
        for own in sets:
            n = len(own) - -(-4 * len(own) // 5) + _shared_at_least(len(own)) if len(own) else 0
            late = common[own >> np.uint64(64 - BUCKET_BITS)]
            keys.append(own[np.argsort(late, kind="stable")[:n]] if late[:n].any() else own[:n])
            sizes.append(len(keys[-1]))
        yield pa.RecordBatch.from_arrays([pa.array(_signed(np.concatenate(keys))), pa.array(np.repeat(np.array(ids, np.int64), sizes))], schema=kind)

    return _read_again(docs, representatives, convert, "shingle long, doc_id long")


def _groups(prefixes: DataFrame, heads: DataFrame, components: DataFrame) -> DataFrame:
    """The documents of every shingle that lies in more than one component, with their signatures."""
    prefixes = prefixes.repartition("shingle")  # one shuffle serves the counts and the join
    shared = prefixes.groupBy("shingle").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("shingle")
    known = heads.join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", "signature", F.coalesce("component", "doc_id").alias("component"))
    members = stored(prefixes.join(shared.hint("shuffle_hash"), "shingle").join(known.select("doc_id", "component"), "doc_id"), "shared-shingles")
    open_groups = (members.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"))
                          .where("low < high").select("shingle", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks")))
    # A large group is cut into blocks, and every two blocks meet in a task of their own.
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return (members.drop("component").join(open_groups, "shingle").withColumn("own", block)
                   .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                   .select("shingle", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "doc_id")
                   .join(known, "doc_id"))


def _search(groups: DataFrame) -> DataFrame:
    """Pairs that the signature trees can't rule out in as many groups as similar documents share."""

    def search(batches):
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            keys = np.stack([table.column(k).to_numpy() for k in range(3)])
            new = np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0))
            last = int(np.flatnonzero(new)[-1])  # the last group may go on in the next batch
            yield from pairs(table.slice(0, last), np.cumsum(new[:last]))
            rest = table.slice(last)
        if rest is not None:
            yield from pairs(rest, np.zeros(len(rest), np.int64))

    def pairs(table, group):
        if len(table) < 2:
            return
        ids, size, component = (table.column(n).to_numpy() for n in ("doc_id", "n_shingles", "component"))
        bits = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint64).reshape(-1, WORDS)
        i, j, own = (table.column(n).to_numpy() for n in ("i", "j", "own"))
        for a, b in candidates(group, size, bits, component):
            once = (i[a] == j[a]) | (own[a] != own[b])  # two members of a block meet where it meets itself
            a, b = a[once], b[once]
            least = _shared_at_least(np.minimum(size[a], size[b]))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.minimum(ids[a], ids[b]), np.maximum(ids[a], ids[b]), least)],
                                             names=["a", "b", "least"])

    found = (groups.select("shingle", "i", "j", "own", "doc_id", "n_shingles", "component", "signature")
                  .repartition("shingle", "i", "j").sortWithinPartitions("shingle", "i", "j", "n_shingles")
                  .mapInArrow(search, "a long, b long, least long"))
    return (found.groupBy("a", "b", "least").agg(F.count("*").alias("n")).where("n >= least").select("a", "b"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest ``doc_id`` that links lead to. A text without
    words, or null, has no shingles and no links. Ids must be distinct; other
    columns are ignored."""
    found = stored(docs.select("doc_id", "text").mapInArrow(_heads, "doc_id long, n_shingles long, digest binary, bands array<long>, "
                                                            "signature binary, part int, times binary"), "shingle-heads")
    heads = found.where("doc_id is not null").drop("part", "times")
    common = _frequent(found)

    # Of equal sets one stands for all.
    equal = heads.where("n_shingles > 0").groupBy("digest").agg(F.min_by(F.struct("doc_id", "n_shingles", "bands", "signature"), "doc_id").alias("x"))
    single = stored(equal.select("digest", "x.*"), "distinct-sets")
    near = _linked(docs, _neighbours(single))
    components = connected_components(near)
    groups = _groups(stored(_prefixes(docs, single, common), "prefixes"), single, components)
    links = near.unionByName(_linked(docs, stored(_search(groups), "candidates")))

    classes = single.select("digest", "doc_id").join(connected_components(links).withColumnRenamed("id", "doc_id"), "doc_id", "left")
    classes = classes.select("digest", F.coalesce("component", "doc_id").alias("component_id"))
    return (heads.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left")
                 .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
