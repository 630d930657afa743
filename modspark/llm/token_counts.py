"""Token counts of documents through a cache of digests.

The cache is a table of (tokenizer digest, content digest, tokens). Contents
that the cache knows are never encoded again; of the others, each distinct one
is encoded once and appended. A cache folder that lasts makes later runs over a
grown corpus pay for new texts only.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


@lru_cache(2)
def _processor(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _encode(texts: DataFrame, model: bytes) -> DataFrame:
    """Tokens of each text (digest, text) as the model's own library counts them."""

    def count(batches):
        processor = _processor(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):  # bounds the ids held at once
                part = batch.slice(at, 256)
                sizes = [len(x) for x in processor.encode(part.column(1).to_pylist(), num_threads=1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64())], names=["digest", "n_tokens"])

    return texts.mapInArrow(count, "digest binary, n_tokens long")


def count_tokens(docs: DataFrame, model_path: str, cache_dir: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs`` (doc_id, text).

    ``model_path`` names a sentencepiece model, ``cache_dir`` the cache's folder,
    which need not exist. A null text counts as an empty one; repeated rows and
    repeated ids give a row each; other columns are ignored."""
    spark = docs.sparkSession
    model = Path(model_path).read_bytes()
    version = hashlib.sha256(model).hexdigest()
    # An empty append creates the folder on the first run.
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_dir)

    def cached() -> DataFrame:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == version)
        return rows.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))

    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    # One document stands for each content that is not cached; only its text moves.
    new = (docs.select("doc_id", digest).groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
               .join(cached(), "digest", "left_anti"))
    texts = (docs.select("doc_id", text.alias("text")).join(new.hint("shuffle_hash"), "doc_id")
                 .where(F.unhex(F.sha2("text", 256)) == F.col("digest")).select("digest", "text"))
    (_encode(texts, model).select(F.lit(version).alias("tokenizer"), "digest", "n_tokens")
        .write.mode("append").parquet(cache_dir))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), digest)
                .join(cached(), "digest").select("doc_id", "n_bytes", "n_tokens"))
