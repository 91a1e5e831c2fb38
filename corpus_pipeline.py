"""From raw documents to training data: filter, deduplicate, decontaminate, protect, encode.

``STAGES`` lists the steps in order.  Each takes (spark, docs, sf_dir) and returns a table
that is written as Parquet and read again as the next step's ``docs``; ``sf_dir`` is the
folder with the other tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.contamination import benchmark_matches
from tidemark.llm.pieces import read_model, with_pieces
from tidemark.llm.private import given_key, pseudonymize
from tidemark.llm.quality import judge_quality
from tidemark.llm.similarity import similar_documents
from tidemark.llm.store import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judged = judge_quality(docs.withColumn("_row", F.struct(*docs.columns)).select("_row", "text"))
    return judged.filter("quality.kept").select("_row.*")


def _without(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows whose ``_key`` is in what ``find`` returns for them.

    The key is the row's own, so repeated rows and rows without an id are told apart.
    """
    keyed = stored(docs.withColumn("_key", F.monotonically_increasing_id()), "keyed-documents")
    return keyed.join(find(keyed).select("_key").distinct(), "_key", "left_anti").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each group of near copies, equal rows included; rows without text stay."""
    return _without(docs, lambda keyed: similar_documents(keyed, "_key").filter("_key <> class_id"))


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, lambda keyed: benchmark_matches(keyed, items, "_key"))


def protect_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms; ``n_chars`` follows the new text."""
    changed = pseudonymize(docs, given_key(spark))
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's piece ids."""
    return with_pieces(docs, read_model())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark),
    ("personal data", protect_people),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
