"""A training corpus from raw documents: quality rules, line and document deduplication, decontamination, mixing.

Each stage takes (spark, documents, folder of corpus tables) and returns what stays of the documents. ``run`` writes
each result to the session's shared checkpoint folder and reads it again for the next stage, so a stage that is lost
starts from the files of the one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.llm import benchmark_overlap, line_dedup, line_quality, similarity_join, source_mix, storage


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break the counting rules or hold mostly boilerplate lines."""
    return line_quality.good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep a line that several documents hold only in the first of them; documents left without words go."""
    return line_dedup.with_unique_lines(docs)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class that shares at least 80 % of its five-word shingles."""
    return similarity_join.one_of_each_class(docs)


def drop_test_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that quote ten words or more of a benchmark item."""
    return benchmark_overlap.without_test_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words meet their targets; ``copy`` numbers the repeats."""
    return source_mix.mixed_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("similar documents", drop_similar_documents),
    ("benchmark decontamination", drop_test_passages),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The mixed corpus made of the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = storage.saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
