"""The corpus operators applied to the tables of a folder.

Every job takes (spark, folder), reads ``<folder>/<table>.parquet`` whole and
returns its result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modspark.llm import bpe, collocations, embedding_dedup, exact_dedup, jaccard_join, language_id, line_dedup, packing, repeated_passages, token_counts, toxicity, url_filter
from modspark.llm.samples import fold
from modspark.llm.storage import scratch_dir
from modspark.llm.tokenizers_io import vocabulary_path
from modspark.sources.tables import read_table

CONTEXT_TOKENS = 4096
URL_RULES = [
    url_filter.Rule("allow", "com"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def token_counts_of_documents(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context window."""
    counts = token_counts.count_tokens(read_table(spark, base, "documents"), vocabulary_path("piece_bpe_32k.model"),
                                       scratch_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Which pages the URL rules let in."""
    return url_filter.judge_urls(read_table(spark, base, "pages"), URL_RULES)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences of 2048 tokens."""
    return pack_rows(read_table(spark, base, "documents"))


def pack_rows(docs: DataFrame) -> DataFrame:
    """Pieces of the packed documents, with a checksum in place of their ids."""
    pieces = packing.pack_documents(docs, vocabulary_path("byte_bpe_50k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Which documents repeat another's text, with a digest of every normalised text."""
    docs = read_table(spark, base, "documents")
    digests = docs.select("doc_id", F.sha2(exact_dedup.normalised(), 256).alias("text_sha256"))
    return exact_dedup.duplicates(docs).join(digests, "doc_id")


def byte_bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    coded = bpe.round_trip(read_table(spark, base, "documents"), vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, base: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from training."""
    docs, held_out = read_table(spark, base, "documents"), fold("doc_id", 4) == 2
    model = toxicity.fit(docs, read_table(spark, base, "labels").where(~held_out))
    return (toxicity.score_documents(docs, model, threshold)
                    .select("doc_id", held_out.alias("held_out"), "score",
                            (F.col("score") >= threshold).cast("int").alias("predicted"), "offending"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document; a third of the ids is held out from training."""
    docs, held_out = read_table(spark, base, "documents"), fold("doc_id", 3) == 1
    model = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return jaccard_join.similar_documents(read_table(spark, base, "documents"))


def similar_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Groups of embeddings that point in nearly the same direction."""
    return embedding_dedup.similar_vectors(read_table(spark, base, "embeddings"))


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Documents without the lines that an earlier document, or the same one, already has."""
    return line_dedup.without_repeated_lines(read_table(spark, base, "documents"))


def documents_without_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur elsewhere, as a digest."""
    left = repeated_passages.without_repeated_passages(read_table(spark, base, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, base, "documents"))
