"""A training corpus in five stages: filter by quality, clean, deduplicate, mix, tokenise.

Each stage takes what the one before it kept and returns documents again
(doc_id, text, lang, source, n_chars); the last returns token ids and their
digests. ``run`` writes every stage's result to the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costwatch.llm import bpe, jobs, lines, mixing, near_duplicates, quality
from costwatch.llm.store import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from all labels, does not reject."""
    model = quality.train(docs, jobs.table(spark, sf_dir, "labels"))
    return quality.score(docs, model).where(F.col("score") >= jobs.GOOD).select(COLUMNS)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that over a tenth of their source's documents carry."""
    return lines.drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of those that repeat id and text."""
    row = ["doc_id", "text_md5"]
    gone = near_duplicates.near_duplicates(docs).where("NOT kept").select(row)
    known = docs.withColumn("text_md5", F.unhex(F.md5(F.coalesce("text", F.lit("")))))
    return known.join(gone.hint("shuffle_hash"), row, "left_anti").dropDuplicates(row).select(COLUMNS)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources gain weight, in random order."""
    return mixing.mix(docs).select(COLUMNS)


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text decoded from them."""
    return bpe.round_trip(docs, jobs.vocabulary(), keep_ids=True)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_boilerplate),
    ("n-gram Jaccard join", one_of_each),
    ("mixing sources to target weights", mixed),
    ("byte-level BPE encoding and decoding", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages on the folder's documents."""
    docs = jobs.table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"corpus-stage-{k}")
    return docs
