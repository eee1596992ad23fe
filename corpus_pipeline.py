"""From raw documents to token files: each stage takes what the one before kept.

A stage is a function of ``(spark, docs, tables_dir)``. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontamination import remove_contaminated
from ledgerlens.llm.jaccard_join import keep_one_of_alike
from ledgerlens.llm.jobs import END_ID, GOOD_SCORE
from ledgerlens.llm.mixing import take_mix
from ledgerlens.llm.quality_rules import score_quality
from ledgerlens.llm.storage import stored
from ledgerlens.llm.token_files import token_file_index, write_token_files
from ledgerlens.session import fresh_dir
from ledgerlens.sources.tables import read_table


def good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; without good and bad examples all stay."""
    labels = read_table(spark, tables_dir, "labels")
    worst, best = labels.agg(F.min("quality"), F.max("quality")).first()
    if worst == best:
        return docs
    scored = score_quality(docs, labels)
    return scored.where(F.col("score") >= GOOD_SCORE).select(docs.columns)


def different_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return keep_one_of_alike(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out documents until every source has its share."""
    return take_mix(docs)


def as_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token files and return their index."""
    path = fresh_dir(spark, "token-files")
    write_token_files(docs, path, "doc_id", "text", END_ID)
    return token_file_index(spark, path, "doc_id")


STAGES = [
    ("quality classifier", good_texts),
    ("n-gram Jaccard join", different_texts),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed_sources),
    ("token files", as_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
