"""From raw documents to token ids: the stages of a training corpus, in order.

``run`` applies the stages to the table ``documents`` of a folder. Each stage's result is
written to the shared work folder and read again by the next, so a lost executor never
costs more than the stage at hand. Stages but the last return the columns of ``documents``,
whatever those are called.

A null text counts as empty, and stays null. Rows without a ``doc_id``, and rows that share one,
are judged by their text like all others; only line dedup leaves them as they are. An empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from droughtlens.llm import bpe, decontamination, line_dedup, quality, simhash
from droughtlens.llm.queries import table, tokenizer_file
from droughtlens.session import new_output_dir


def apart(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but id and text renamed, so that an operator's own columns replace none of them."""
    return docs.select(*[docs[f"`{c}`"].alias(c if c in ("doc_id", "text") else f"_own_{k}") for k, c in enumerate(docs.columns)])


def together(left: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names again."""
    return left.select(*[F.col(c if c in ("doc_id", "text") else f"_own_{k}").alias(c) for k, c in enumerate(docs.columns)])


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the table ``labels``, rejects."""
    scored = quality.with_quality(apart(docs), table(spark, folder, "labels"))
    return together(scored.where("score >= 0.5"), docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out passages that an earlier document has; documents that had nothing else go."""
    left = line_dedup.without_repeated_lines(apart(docs))
    left = left.where("lines_removed = 0 OR trim(text) <> ''")
    if "n_chars" in docs.columns:
        own, changed = f"_own_{docs.columns.index('n_chars')}", F.length("text").cast(docs.schema["n_chars"].dataType)
        left = left.withColumn(own, F.when(F.col("lines_removed") > 0, changed).otherwise(F.col(own)))
    return together(left, docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return together(simhash.keep_first_of_group(apart(docs)), docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the table ``benchmark``."""
    found = decontamination.with_matches(apart(docs), table(spark, folder, "benchmark"))
    return together(found.where(F.size("hit_spans") == 0), docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's ``token_ids`` and the text that they decode to, ``decoded``."""
    return bpe.with_round_trip(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", remove_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs, path = table(spark, folder, "documents"), new_output_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
