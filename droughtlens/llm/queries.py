"""Whole-table runs of the corpus operators over a folder of Parquet tables.

Each function takes ``(spark, folder)`` and returns one row per document (or per query
and neighbour). Tokenizer files come from the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from droughtlens.llm import (
    bpe,
    decontamination,
    filter_audit,
    line_dedup,
    neighbours,
    packing,
    phrases,
    quality,
    secret_scan,
    sharding,
    simhash,
    substring_dedup,
    token_shards,
)
from droughtlens.session import new_output_dir

END_OF_DOCUMENT = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_shard_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id shards, read the files back and return their ids' digests."""
    written = token_shards.write_token_shards(
        table(spark, folder, "documents"), new_output_dir(spark, "token_shards"),
        tokenizer_file("byte_bpe_50k.json"), END_OF_DOCUMENT)
    return token_shards.shard_digests(written)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontamination.contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return secret_scan.secret_report(table(spark, folder, "documents"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of ids and decoded texts."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return bpe.token_digests(docs, tokenizer_file("word_bpe_49k.json")).drop("text")


def random_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into uniformly random shards of equal counts."""
    return sharding.shard_report(table(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash."""
    return simhash.near_duplicate_report(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones."""
    return quality.quality_report(table(spark, folder, "documents"), table(spark, folder, "labels"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors.where("vec_id % 100 = 0"), vectors)


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs)


def repeated_string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without strings of 200 bytes that occur more than once."""
    return substring_dedup.removal_digests(table(spark, folder, "documents"))


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in every order, per language."""
    return filter_audit.audit(table(spark, folder, "documents"), table(spark, folder, "labels"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, cut and packed into sequences of at most 2048 tokens."""
    return packing.packing_report(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), 0, 2048)
