"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and returns a DataFrame that is written to
shared storage before the next one reads it, so a stage starts from files and a lost executor
repeats at most its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.llm import mixing, near, packing, quality, suffixes
from shopflow.llm.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality.good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near.without_near_duplicates(docs)


def cleaned_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages out that occur more than once in the corpus."""
    return suffixes.cleaned_documents(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Order the documents so that every stretch holds the sources at their target weights."""
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences that follow the mixed order."""
    return packing.pack_documents(docs, order="position")


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("repeated passages", cleaned_documents),
    ("source mixing", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after another, over the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
