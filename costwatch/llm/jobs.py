"""One job per operator over a folder of tables: ``job(spark, folder)`` returns the result.

The folder holds ``<table>.parquet`` for ``documents`` (doc_id, text, lang,
source), ``labels`` (doc_id, quality) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costwatch.llm import bpe, copied_bytes, filter_audit, hard_negatives, lines, mixing, near_duplicates, passages, quality, sharding, vectors

# Shards that a training run reads side by side.
SHARDS = [f"shard-{k:04d}" for k in range(512)]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary() -> dict[bytes, int]:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Every whole document with its shard."""
    return sharding.place(table(spark, folder, "documents"), F.col("doc_id"), SHARDS)


def boilerplate_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that over a tenth of its source's documents carry."""
    return lines.drop_boilerplate(table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A training mix of the documents, with small sources lifted, in random order."""
    return mixing.mix(table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.round_trip(table(spark, folder, "documents"), vocabulary())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates and how many documents it is linked with."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages of 20 words that stand earlier in the corpus."""
    kept = passages.drop_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def copied_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without strings of 50 bytes that an earlier document has too."""
    kept = copied_bytes.drop_copied_bytes(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source in every order, alone and after each other."""
    return filter_audit.text_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def hard_negative_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh has the next label, as a model must bear wrong labels."""
    vectors = table(spark, folder, "embeddings")
    wrong = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors.withColumn("label", wrong), F.col("vec_id") % 100 == 0)


# Documents that score less are rejected.
GOOD = 0.3


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learnt from four fifths of the labels; ``held_out`` marks the last fifth."""
    def held_out(doc_id: Column) -> Column:
        return F.crc32(doc_id.cast("string")) % 5 == 0

    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels")
    model = quality.train(docs, labels.where(~held_out(F.col("doc_id"))))
    return quality.score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's group of near duplicates and how many embeddings it is linked with."""
    return vectors.near_vectors(table(spark, folder, "embeddings"))
