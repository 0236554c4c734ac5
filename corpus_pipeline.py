"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of the tables) and returns what it keeps;
the result is written as Parquet and reread as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.llm import exact_dedup, mixing, near_dedup, packing, quality_rules
from martforge.llm.common import read_documents, store


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return quality_rules.drop_low_quality(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(docs)


def mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return mixing.repeat_to_weights(docs)


def sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("exact dedup", exact_copies),
    ("near dedup", near_copies),
    ("source mixing", mixture),
    ("packing", sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; returns the packed pieces."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
